-- uses: valid_readings, stg_readings, latest_reading
WITH m AS (
    SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(time)) / 60000000.0) AS BIGINT) AS minutes_since_last
    FROM latest_reading
)
SELECT sensor_id, time, temperature_f,
       CASE WHEN temperature_f IS NULL THEN NULL WHEN temperature_f >= 95 THEN 'red' WHEN temperature_f >= 85 THEN 'orange'
            WHEN temperature_f >= 50 THEN 'green' ELSE 'blue' END AS temp_band,
       humidity_percent,
       CASE WHEN humidity_percent IS NULL THEN NULL WHEN humidity_percent >= 75 THEN 'red' WHEN humidity_percent >= 65 THEN 'orange'
            WHEN humidity_percent >= 50 THEN 'yellow' ELSE 'green' END AS humidity_band,
       minutes_since_last,
       CASE WHEN minutes_since_last >= 120 THEN 'red' ELSE 'green' END AS freshness_band
FROM m
