-- uses: valid_readings, stg_readings, half_hour_readings
WITH site AS (
    SELECT slot_start, timezone('America/New_York', timezone('UTC', slot_start)) AS read_at_local,
           (2 * sum(CAST(humidity_percent * 100 AS BIGINT)) + count(humidity_percent)) // (2 * count(humidity_percent)) AS cents
    FROM half_hour_readings GROUP BY slot_start
),
flagged AS (
    SELECT *, cents >= 6000 AS is_high, lag(cents >= 6000) OVER (ORDER BY slot_start) AS prev_high FROM site
),
grouped AS (
    SELECT *, sum(CASE WHEN prev_high IS NULL OR prev_high <> is_high THEN 1 ELSE 0 END) OVER (ORDER BY slot_start) AS grp FROM flagged
),
streaks AS (
    SELECT grp, min(read_at_local) AS streak_start, max(read_at_local) AS streak_end, count(*) AS reading_count,
           sum(cents) AS cents, max(cents) AS peak
    FROM grouped WHERE is_high GROUP BY grp HAVING count(*) >= 2
)
SELECT row_number() OVER (ORDER BY reading_count DESC, grp) AS rank, streak_start, streak_end,
       reading_count * 30 AS duration_minutes,
       CAST(round(reading_count * 30 / 60.0, 1) AS DECIMAL(10, 1)) AS duration_hours,
       CAST(((2 * cents + reading_count) // (2 * reading_count)) / 100 AS DECIMAL(5, 2)) AS avg_humidity,
       CAST(peak / 100 AS DECIMAL(5, 2)) AS peak_humidity, reading_count
FROM streaks
QUALIFY rank <= 50
