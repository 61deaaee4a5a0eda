-- uses: valid_readings, stg_readings, hourly_profile
SELECT sensor_id, make_timestamp(2024, month_num, 1, hour_of_day, 0, 0) AS time, CAST(humidity_avg AS DOUBLE) AS value
FROM hourly_profile
