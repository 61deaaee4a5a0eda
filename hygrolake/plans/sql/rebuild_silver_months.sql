-- uses: normalize_timestamps, dedup_readings
SELECT year, month, sensor_id, "timestamp", temperature_c, temperature_f, humidity_percent FROM dedup_readings
