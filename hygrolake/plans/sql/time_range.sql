-- uses: valid_readings, stg_readings
SELECT *
FROM stg_readings
WHERE read_at_utc BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'
