SELECT sensor_id, sampled_at AS "timestamp", temperature_c, temperature_c * 9 / 5 + 32 AS temperature_f, humidity_percent
FROM sensor_samples
WHERE error IS NULL
