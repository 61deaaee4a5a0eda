SELECT sensor_id,
       avg(CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END) AS avg_humidity,
       count(CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END) AS n_values
FROM readings
WHERE "timestamp" > TIMESTAMP '2025-03-31 12:00:00'
GROUP BY sensor_id
HAVING n_values > 0
