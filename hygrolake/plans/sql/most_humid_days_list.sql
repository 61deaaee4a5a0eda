-- uses: valid_readings, stg_readings, daily_summary, extreme_days
SELECT sensor_id, rank, day, humidity_avg, temp_f_avg
FROM extreme_days
WHERE category = 'most_humid'
