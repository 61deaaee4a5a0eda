SELECT sensor_id, "timestamp", temperature_c, temperature_f, humidity_percent,
       strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month
FROM readings
