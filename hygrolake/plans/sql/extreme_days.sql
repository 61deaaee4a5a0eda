-- uses: valid_readings, stg_readings, daily_summary
WITH recent AS (
    SELECT * FROM daily_summary WHERE day >= DATE '2024-04-01'
),
ranked AS (
    SELECT sensor_id, 'coldest' AS category,
           row_number() OVER (PARTITION BY sensor_id ORDER BY temp_f_avg ASC NULLS LAST, day) AS rank,
           day, temp_f_avg, temp_f_min AS temp_f_extreme, humidity_avg
    FROM recent
    UNION ALL
    SELECT sensor_id, 'hottest',
           row_number() OVER (PARTITION BY sensor_id ORDER BY temp_f_avg DESC NULLS LAST, day),
           day, temp_f_avg, temp_f_max, humidity_avg
    FROM recent
    UNION ALL
    SELECT sensor_id, 'most_humid',
           row_number() OVER (PARTITION BY sensor_id ORDER BY humidity_avg DESC NULLS LAST, day),
           day, temp_f_avg, CAST(NULL AS DECIMAL(5, 2)), humidity_avg
    FROM recent
)
SELECT * FROM ranked WHERE rank <= 15
