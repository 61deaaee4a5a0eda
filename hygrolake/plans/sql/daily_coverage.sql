-- uses: valid_readings, stg_readings
WITH per_day AS (
    SELECT sensor_id, CAST(read_at_local AS DATE) AS day, count(*) AS readings,
           CAST(count(DISTINCT hour(read_at_local)) AS INTEGER) AS hours_with_data
    FROM stg_readings GROUP BY ALL
),
pairs AS (
    SELECT sensor_id, read_at_utc AS gap_start,
           lead(read_at_utc) OVER (PARTITION BY sensor_id ORDER BY read_at_utc) AS gap_end
    FROM stg_readings
),
longest AS (
    SELECT sensor_id, CAST(timezone('America/New_York', timezone('UTC', gap_start)) AS DATE) AS day,
           max(CAST(trunc((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0) AS BIGINT)) AS longest_gap_minutes
    FROM pairs WHERE gap_end IS NOT NULL GROUP BY ALL
)
SELECT p.sensor_id, p.day, p.readings, p.hours_with_data,
       CAST((epoch(timezone('America/New_York', CAST(p.day + INTERVAL 1 DAY AS TIMESTAMP)))
             - epoch(timezone('America/New_York', CAST(p.day AS TIMESTAMP)))) / 3600 AS INTEGER) AS hours_in_day,
       l.longest_gap_minutes
FROM per_day p LEFT JOIN longest l USING (sensor_id, day)
