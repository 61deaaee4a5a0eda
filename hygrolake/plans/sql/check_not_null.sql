-- uses: valid_readings, stg_readings, daily_summary
SELECT 'stg_readings.read_at_utc' AS column_name, count(*) FILTER (WHERE read_at_utc IS NULL) AS failures FROM stg_readings
UNION ALL SELECT 'stg_readings.read_at_local', count(*) FILTER (WHERE read_at_local IS NULL) FROM stg_readings
UNION ALL SELECT 'stg_readings.temperature_c', count(*) FILTER (WHERE temperature_c IS NULL) FROM stg_readings
UNION ALL SELECT 'stg_readings.temperature_f', count(*) FILTER (WHERE temperature_f IS NULL) FROM stg_readings
UNION ALL SELECT 'stg_readings.humidity_percent', count(*) FILTER (WHERE humidity_percent IS NULL) FROM stg_readings
UNION ALL SELECT 'daily_summary.day', count(*) FILTER (WHERE day IS NULL) FROM daily_summary
UNION ALL SELECT 'monthly_summary.month', count(*) FILTER (WHERE month IS NULL)
          FROM (SELECT sensor_id, date_trunc('month', read_at_local) AS month FROM stg_readings GROUP BY ALL)
