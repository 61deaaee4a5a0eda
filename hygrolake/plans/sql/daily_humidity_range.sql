-- uses: valid_readings, stg_readings, daily_summary
SELECT sensor_id, CAST(day AS TIMESTAMP) AS time,
       CAST(humidity_min AS DOUBLE) AS humidity_min, CAST(humidity_avg AS DOUBLE) AS humidity_avg, CAST(humidity_max AS DOUBLE) AS humidity_max
FROM daily_summary
WHERE CAST(day AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'
