-- uses: normalize_timestamps, dedup_readings
WITH staged AS (
    SELECT sensor_id, CAST(timezone('America/New_York', timezone('UTC', "timestamp")) AS DATE) AS day,
           CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(5, 2)) AS c,
           CASE WHEN NOT isnan(temperature_f) THEN CAST(CAST(temperature_f AS VARCHAR) AS DECIMAL(5, 2)) END AS f,
           CAST(CAST(humidity_percent AS VARCHAR) AS DECIMAL(5, 2)) AS h
    FROM dedup_readings
    WHERE temperature_c BETWEEN -20 AND 60 AND humidity_percent BETWEEN 0 AND 100
),
days AS (
    SELECT sensor_id, day, count(*) AS reading_count,
           min(f) AS temp_f_min, max(f) AS temp_f_max, sum(CAST(f * 100 AS BIGINT)) AS f, count(f) AS nf,
           min(c) AS temp_c_min, max(c) AS temp_c_max, sum(CAST(c * 100 AS BIGINT)) AS c,
           min(h) AS humidity_min, max(h) AS humidity_max, sum(CAST(h * 100 AS BIGINT)) AS h
    FROM staged GROUP BY ALL
)
SELECT * EXCLUDE (f, nf, c, h),
       CAST(sign(f) * ((2 * abs(f) + nf) // (2 * nf)) / 100 AS DECIMAL(5, 2)) AS temp_f_avg,
       CAST(sign(c) * ((2 * abs(c) + reading_count) // (2 * reading_count)) / 100 AS DECIMAL(5, 2)) AS temp_c_avg,
       CAST((2 * h + reading_count) // (2 * reading_count) / 100 AS DECIMAL(5, 2)) AS humidity_avg
FROM days
