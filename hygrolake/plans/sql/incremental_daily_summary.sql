-- uses: valid_readings, stg_readings, daily_summary
WITH touched AS (
    SELECT DISTINCT sensor_id, CAST(timezone('America/New_York', timezone('UTC', "timestamp")) AS DATE) AS day
    FROM valid_readings
    WHERE received_at > TIMESTAMP '2025-03-25 00:00:00'
)
SELECT d.* FROM daily_summary d SEMI JOIN touched t ON d.sensor_id = t.sensor_id AND d.day = t.day
