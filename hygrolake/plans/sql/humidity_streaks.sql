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
runs AS (
    SELECT sensor_id, grp, bool_or(is_high) AS is_high,
           min(read_at_local) AS streak_start, max(read_at_local) AS streak_end,
           sum(m) AS reading_count, sum(m * CAST(humidity_percent * 100 AS BIGINT)) AS cents,
           max(humidity_percent) AS peak_humidity
    FROM grouped GROUP BY ALL
),
streaks AS (
    SELECT sensor_id, grp, streak_start, streak_end,
           CAST(reading_count * 30 AS BIGINT) AS duration_minutes,
           CAST(round(reading_count * 30 / 60.0, 1) AS DECIMAL(10, 1)) AS duration_hours,
           CAST(((2 * cents + reading_count) // (2 * reading_count)) / 100 AS DECIMAL(5, 2)) AS avg_humidity,
           peak_humidity, CAST(reading_count AS BIGINT) AS reading_count
    FROM runs
    WHERE is_high AND reading_count * 30 >= 60
)
SELECT sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY duration_minutes DESC, streak_start, grp) AS rank,
       streak_start, streak_end, duration_minutes, duration_hours, avg_humidity, peak_humidity, reading_count
FROM streaks
QUALIFY rank <= 50
