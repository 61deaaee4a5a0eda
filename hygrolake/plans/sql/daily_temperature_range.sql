-- uses: valid_readings, stg_readings, daily_summary
SELECT sensor_id, CAST(day AS TIMESTAMP) AS time,
       CAST(temp_f_min AS DOUBLE) AS temp_f_min, CAST(temp_f_avg AS DOUBLE) AS temp_f_avg, CAST(temp_f_max AS DOUBLE) AS temp_f_max
FROM daily_summary
WHERE CAST(day AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'
