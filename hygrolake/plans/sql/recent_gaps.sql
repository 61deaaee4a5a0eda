-- uses: valid_readings, stg_readings
WITH recent AS (
    SELECT sensor_id, read_at_utc FROM stg_readings WHERE read_at_utc >= TIMESTAMP '2025-03-25 00:00:00'
),
pairs AS (
    SELECT sensor_id, read_at_utc AS gap_start,
           lead(read_at_utc) OVER (PARTITION BY sensor_id ORDER BY read_at_utc) AS gap_end
    FROM recent
)
SELECT sensor_id, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
FROM pairs
WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 7200000000
