-- uses: valid_readings, stg_readings
SELECT sensor_id,
       CAST(read_at_local AS DATE) AS day,
       count(*) AS reading_count,
       min(temperature_f) AS temp_f_min,
       max(temperature_f) AS temp_f_max,
       CAST(sign(sum(temperature_f)) * ((2 * abs(sum(CAST(temperature_f * 100 AS BIGINT))) + count(temperature_f)) // (2 * count(temperature_f))) / 100 AS DECIMAL(5, 2)) AS temp_f_avg,
       min(temperature_c) AS temp_c_min,
       max(temperature_c) AS temp_c_max,
       CAST(sign(sum(temperature_c)) * ((2 * abs(sum(CAST(temperature_c * 100 AS BIGINT))) + count(temperature_c)) // (2 * count(temperature_c))) / 100 AS DECIMAL(5, 2)) AS temp_c_avg,
       min(humidity_percent) AS humidity_min,
       max(humidity_percent) AS humidity_max,
       CAST(sign(sum(humidity_percent)) * ((2 * abs(sum(CAST(humidity_percent * 100 AS BIGINT))) + count(humidity_percent)) // (2 * count(humidity_percent))) / 100 AS DECIMAL(5, 2)) AS humidity_avg
FROM stg_readings
GROUP BY 1, 2
