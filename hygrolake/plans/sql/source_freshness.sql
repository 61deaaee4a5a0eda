WITH newest AS (
    SELECT sensor_id, max("timestamp") AS max_loaded_at FROM readings GROUP BY sensor_id
),
aged AS (
    SELECT *, epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(max_loaded_at) AS age_us FROM newest
)
SELECT sensor_id, max_loaded_at,
       CAST(trunc(age_us / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN age_us > 21600000000 THEN 'error'
            WHEN age_us > 7200000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM aged
