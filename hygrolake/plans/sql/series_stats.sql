-- uses: valid_readings, stg_readings, daily_summary, adaptive_series
SELECT sensor_id, 'temperature_f' AS metric, min(temperature_f) AS min_value, max(temperature_f) AS max_value,
       avg(temperature_f) AS mean_value
FROM adaptive_series GROUP BY sensor_id
UNION ALL
SELECT sensor_id, 'humidity_percent', min(humidity_percent), max(humidity_percent), avg(humidity_percent)
FROM adaptive_series GROUP BY sensor_id
