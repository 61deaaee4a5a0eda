-- uses: valid_readings, stg_readings
WITH slots AS (
    SELECT sensor_id, time_bucket(INTERVAL 30 MINUTE, read_at_utc, TIMESTAMP '2000-01-01') AS slot_start, count(*) AS reading_count,
           sum(CAST(temperature_c * 100 AS HUGEINT)) AS c, count(temperature_c) AS nc,
           sum(CAST(temperature_f * 100 AS HUGEINT)) AS f, count(temperature_f) AS nf,
           sum(CAST(humidity_percent * 100 AS HUGEINT)) AS h, count(humidity_percent) AS nh
    FROM stg_readings GROUP BY ALL
)
SELECT sensor_id, slot_start, reading_count,
       CAST(sign(c) * ((2 * abs(c) + nc) // (2 * nc)) AS DECIMAL(18, 2)) / 100 AS temperature_c,
       CAST(sign(f) * ((2 * abs(f) + nf) // (2 * nf)) AS DECIMAL(18, 2)) / 100 AS temperature_f,
       CAST(sign(h) * ((2 * abs(h) + nh) // (2 * nh)) AS DECIMAL(18, 2)) / 100 AS humidity_percent
FROM slots
