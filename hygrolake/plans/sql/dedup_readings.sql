-- uses: normalize_timestamps
WITH typed AS (
    SELECT b.file_key, CAST(b.line_no AS INTEGER) AS line_no,
           regexp_extract(b.file_key, '(^|/)year=([^/]*)/', 2) AS year,
           regexp_extract(b.file_key, '(^|/)month=([^/]*)/', 2) AS month,
           b.sensor_id, n.timestamp_utc AS "timestamp",
           CASE WHEN b.temperature_c IS NULL OR b.temperature_c = '' THEN NULL ELSE CAST(b.temperature_c AS DOUBLE) END AS temperature_c,
           CASE WHEN b.temperature_f IS NULL OR b.temperature_f = '' THEN NULL ELSE CAST(b.temperature_f AS DOUBLE) END AS temperature_f,
           CASE WHEN b.humidity_percent IS NULL OR b.humidity_percent = '' THEN NULL ELSE CAST(b.humidity_percent AS DOUBLE) END AS humidity_percent
    FROM bronze_lines b
    JOIN normalize_timestamps n ON n.file_key = b.file_key AND n.line_no = b.line_no
    WHERE b.file_key LIKE '%.csv.gz' AND n.valid
)
SELECT year, month, sensor_id, "timestamp", temperature_c, temperature_f, humidity_percent, file_key, line_no
FROM typed
QUALIFY row_number() OVER (PARTITION BY year, month, sensor_id, "timestamp" ORDER BY file_key, line_no) = 1
