-- uses: valid_readings, stg_readings, daily_summary
SELECT * FROM daily_summary
