-- uses: valid_readings, stg_readings
WITH distinct_rows AS (
    SELECT sensor_id, read_at_local, read_at_utc, humidity_percent, count(*) AS m
    FROM stg_readings
    GROUP BY ALL
),
flagged AS (
    SELECT *, humidity_percent >= 60 AS is_high,
           lag(humidity_percent >= 60) OVER (PARTITION BY sensor_id ORDER BY read_at_local, read_at_utc, humidity_percent) AS prev_high
    FROM distinct_rows
),
grouped AS (
    SELECT *, sum(CASE WHEN prev_high IS NULL OR prev_high <> is_high THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY read_at_local, read_at_utc, humidity_percent ROWS UNBOUNDED PRECEDING) AS grp
    FROM flagged
),
run_info AS (
    SELECT sensor_id, grp, min(read_at_local) AS run_start, sum(m) AS run_rows FROM grouped GROUP BY ALL
)
SELECT s.sensor_id, s.read_at_utc, s.read_at_local, s.humidity_percent, g.is_high, r.run_start, r.run_rows
FROM stg_readings s
JOIN grouped g USING (sensor_id, read_at_local, read_at_utc, humidity_percent)
JOIN run_info r USING (sensor_id, grp)
