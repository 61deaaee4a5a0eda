SELECT sample_id, temperature_c, temperature_c * 9 / 5 + 32 AS temperature_f
FROM sensor_samples
WHERE error IS NULL
