-- uses: valid_readings, stg_readings, humidity_streaks
SELECT sensor_id, rank, streak_start, streak_end, duration_hours, avg_humidity, peak_humidity
FROM humidity_streaks
WHERE rank <= 20
