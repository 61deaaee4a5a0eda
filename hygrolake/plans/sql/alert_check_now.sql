-- uses: trailing_mean
SELECT sensor_id, avg_humidity, avg_humidity > 55 AS alert FROM trailing_mean
