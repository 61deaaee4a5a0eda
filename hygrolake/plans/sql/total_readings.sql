-- uses: valid_readings, stg_readings
SELECT sensor_id, TIMESTAMP '2025-04-01 00:00:00' AS time, count(*) AS total_readings
FROM stg_readings
GROUP BY sensor_id
