-- uses: valid_readings
WITH times AS (SELECT DISTINCT sensor_id, "timestamp" FROM valid_readings),
waits AS (
    SELECT sensor_id,
           (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp"))) // 1000000 AS wait
    FROM times
),
cadence AS (SELECT sensor_id, quantile_disc(wait, 0.5) AS cadence_seconds FROM waits WHERE wait IS NOT NULL GROUP BY sensor_id),
valid AS (
    SELECT sensor_id, count(*) AS n, min("timestamp") AS first_reading, max("timestamp") AS last_reading FROM valid_readings GROUP BY sensor_id
)
SELECT r.sensor_id, any_value(v.first_reading) AS first_reading, any_value(v.last_reading) AS last_reading,
       min(r.received_at) AS first_received, max(r.received_at) AS last_received,
       any_value(c.cadence_seconds) AS cadence_seconds, count(*) AS total_rows,
       (count(*) - coalesce(any_value(v.n), 0)) / count(*) AS rejected_share
FROM readings r LEFT JOIN valid v USING (sensor_id) LEFT JOIN cadence c USING (sensor_id)
GROUP BY r.sensor_id
