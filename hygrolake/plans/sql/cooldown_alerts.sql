-- uses: threshold_breaches
WITH RECURSIVE chain AS (
    SELECT sensor_id, min("timestamp") AS t FROM threshold_breaches GROUP BY sensor_id
    UNION ALL
    SELECT c.sensor_id,
           (SELECT min(b."timestamp") FROM threshold_breaches b
            WHERE b.sensor_id = c.sensor_id AND b."timestamp" >= c.t + INTERVAL 24 HOUR) AS t
    FROM chain c
    WHERE c.t IS NOT NULL
)
SELECT c.sensor_id, c.t AS alert_at, b.avg_humidity
FROM chain c
JOIN threshold_breaches b ON b.sensor_id = c.sensor_id AND b."timestamp" = c.t
