-- uses: valid_readings, stg_readings
SELECT sensor_id,
       CAST(month(read_at_local) AS INTEGER) AS month_num,
       strftime(read_at_local, '%b') AS month_name,
       CAST(hour(read_at_local) AS INTEGER) AS hour_of_day,
       count(*) AS reading_count,
       CAST(sign(sum(temperature_f)) * ((2 * abs(sum(CAST(temperature_f * 100 AS BIGINT))) + count(temperature_f)) // (2 * count(temperature_f))) / 100 AS DECIMAL(5, 2)) AS temp_f_avg,
       CAST(sign(sum(temperature_c)) * ((2 * abs(sum(CAST(temperature_c * 100 AS BIGINT))) + count(temperature_c)) // (2 * count(temperature_c))) / 100 AS DECIMAL(5, 2)) AS temp_c_avg,
       CAST(sign(sum(humidity_percent)) * ((2 * abs(sum(CAST(humidity_percent * 100 AS BIGINT))) + count(humidity_percent)) // (2 * count(humidity_percent))) / 100 AS DECIMAL(5, 2)) AS humidity_avg
FROM stg_readings
GROUP BY 1, 2, 3, 4
