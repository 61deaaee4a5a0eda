-- uses: valid_readings, stg_readings, daily_summary, extreme_days
SELECT sensor_id, rank, day, temp_f_avg, temp_f_extreme, humidity_avg
FROM extreme_days
WHERE category = 'coldest'
