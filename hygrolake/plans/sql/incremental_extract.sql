SELECT sensor_id, "timestamp", temperature_c, temperature_f, humidity_percent
FROM readings
WHERE "timestamp" > coalesce((SELECT CAST(cursor_value AS TIMESTAMP) FROM job_state WHERE job = 'export_readings'),
                             TIMESTAMP '1970-01-01 00:00:00')
