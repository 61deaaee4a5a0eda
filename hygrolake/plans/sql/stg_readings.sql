-- uses: valid_readings
SELECT sensor_id,
       "timestamp" AS read_at_utc,
       timezone('America/New_York', timezone('UTC', "timestamp")) AS read_at_local,
       CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(5, 2)) AS temperature_c,
       CASE WHEN isnan(temperature_f) THEN NULL
            ELSE CAST(CAST(temperature_f AS VARCHAR) AS DECIMAL(5, 2)) END AS temperature_f,
       CAST(CAST(humidity_percent AS VARCHAR) AS DECIMAL(5, 2)) AS humidity_percent
FROM valid_readings
