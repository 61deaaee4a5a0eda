-- uses: threshold_breaches, cooldown_alerts
WITH RECURSIVE means AS (
    SELECT sensor_id, "timestamp" AS t FROM readings r
    WHERE "timestamp" IS NOT NULL AND EXISTS (
        SELECT 1 FROM readings o
        WHERE o.sensor_id = r.sensor_id AND o."timestamp" > r."timestamp" - INTERVAL 12 HOUR AND o."timestamp" <= r."timestamp"
          AND o.humidity_percent IS NOT NULL AND NOT isnan(o.humidity_percent))
    GROUP BY ALL
),
neighbours AS (
    SELECT m.sensor_id, m.t, b.avg_humidity, lag(m.t) OVER w AS before, lag(b.avg_humidity) OVER w AS mean_before, lead(m.t) OVER w AS after
    FROM means m LEFT JOIN threshold_breaches b ON b.sensor_id = m.sensor_id AND b."timestamp" = m.t
    WINDOW w AS (PARTITION BY m.sensor_id ORDER BY m.t)
),
spells AS (
    SELECT *, sum(CASE WHEN mean_before IS NOT NULL AND t - before < INTERVAL 12 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY t) AS spell
    FROM neighbours WHERE avg_humidity IS NOT NULL
)
SELECT s.sensor_id, min(t) AS started_at, max(t) AS last_breach_at,
       CASE WHEN arg_max_null(after, t) - max(t) < INTERVAL 12 HOUR THEN arg_max_null(after, t) END AS recovered_at,
       max(s.avg_humidity) AS peak_avg_humidity, count(*) AS breaches, count(a.alert_at) AS alerts
FROM spells s LEFT JOIN cooldown_alerts a ON a.sensor_id = s.sensor_id AND a.alert_at = s.t
GROUP BY s.sensor_id, spell
