WITH per_instant AS (
    SELECT sensor_id, "timestamp", epoch_us("timestamp") AS t,
           sum(CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END) AS s,
           count(CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END) AS n
    FROM readings
    WHERE "timestamp" IS NOT NULL
    GROUP BY sensor_id, "timestamp"
),
windowed AS (
    SELECT sensor_id, "timestamp", sum(s) OVER w AS ws, sum(n) OVER w AS wn
    FROM per_instant
    WINDOW w AS (PARTITION BY sensor_id ORDER BY t RANGE BETWEEN 43199999999 PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, "timestamp", ws / wn AS avg_humidity
FROM windowed
WHERE wn > 0 AND ws / wn > 55
