-- uses: valid_readings, stg_readings
SELECT sensor_id, read_at_utc, temperature_f,
       CASE WHEN temperature_f IS NULL THEN NULL WHEN temperature_f >= 95 THEN 'red' WHEN temperature_f >= 85 THEN 'orange'
            WHEN temperature_f >= 50 THEN 'green' ELSE 'blue' END AS temp_band,
       humidity_percent,
       CASE WHEN humidity_percent IS NULL THEN NULL WHEN humidity_percent >= 75 THEN 'red' WHEN humidity_percent >= 65 THEN 'orange'
            WHEN humidity_percent >= 50 THEN 'yellow' ELSE 'green' END AS humidity_band
FROM stg_readings
