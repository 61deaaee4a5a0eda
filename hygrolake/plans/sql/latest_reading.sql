-- uses: valid_readings, stg_readings
SELECT sensor_id, read_at_utc AS time,
       CAST(temperature_f AS DOUBLE) AS temperature_f, CAST(humidity_percent AS DOUBLE) AS humidity_percent
FROM stg_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id
                           ORDER BY read_at_utc DESC, temperature_f DESC NULLS LAST, humidity_percent DESC NULLS LAST) = 1
