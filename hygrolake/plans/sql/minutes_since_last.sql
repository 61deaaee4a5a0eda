-- uses: valid_readings, stg_readings
SELECT sensor_id, TIMESTAMP '2025-04-01 00:00:00' AS time,
       CAST(trunc((epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(max(read_at_utc))) / 60000000.0) AS BIGINT) AS value
FROM stg_readings
GROUP BY sensor_id
