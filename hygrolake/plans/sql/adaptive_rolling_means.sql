-- uses: valid_readings, stg_readings, daily_summary
WITH c AS (
    SELECT sensor_id, day, CAST(temp_f_avg * 100 AS BIGINT) AS f, CAST(humidity_avg * 100 AS BIGINT) AS h
    FROM daily_summary
    WHERE CAST(day AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'
),
w AS (
    SELECT sensor_id, CAST(day AS TIMESTAMP) AS time,
           sum(f) OVER w7 AS sf7, count(f) OVER w7 AS nf7, sum(h) OVER w7 AS sh7, count(h) OVER w7 AS nh7,
           sum(f) OVER w30 AS sf30, count(f) OVER w30 AS nf30, sum(h) OVER w30 AS sh30, count(h) OVER w30 AS nh30
    FROM c
    WINDOW w7 AS (PARTITION BY sensor_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY sensor_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, time,
       CASE WHEN nf7 > 0 THEN sign(sf7) * ((2 * abs(sf7) + nf7) // (2 * nf7)) / 100.0 END AS temp_f_7d,
       CASE WHEN nf30 > 0 THEN sign(sf30) * ((2 * abs(sf30) + nf30) // (2 * nf30)) / 100.0 END AS temp_f_30d,
       CASE WHEN nh7 > 0 THEN sign(sh7) * ((2 * abs(sh7) + nh7) // (2 * nh7)) / 100.0 END AS humidity_7d,
       CASE WHEN nh30 > 0 THEN sign(sh30) * ((2 * abs(sh30) + nh30) // (2 * nh30)) / 100.0 END AS humidity_30d
FROM w
