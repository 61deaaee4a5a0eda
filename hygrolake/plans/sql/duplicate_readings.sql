WITH versions AS (
    SELECT sensor_id, "timestamp", count(*) AS n_rows,
           count(DISTINCT [CAST(temperature_c AS VARCHAR), CAST(temperature_f AS VARCHAR), CAST(humidity_percent AS VARCHAR)]) AS n_versions
    FROM readings
    WHERE "timestamp" IS NOT NULL
    GROUP BY sensor_id, "timestamp"
)
SELECT * FROM versions WHERE n_rows > 1
