-- uses: discover_bronze_files, affected_partitions
WITH typed AS (
    SELECT file_key, CAST(line_no AS INTEGER) AS line_no,
           regexp_extract(file_key, '(^|/)year=([^/]*)/', 2) AS year,
           regexp_extract(file_key, '(^|/)month=([^/]*)/', 2) AS month,
           sensor_id, "timestamp" AS timestamp_text,
           CASE WHEN temperature_c IS NULL OR temperature_c = '' THEN NULL ELSE CAST(temperature_c AS DOUBLE) END AS temperature_c,
           CASE WHEN temperature_f IS NULL OR temperature_f = '' THEN NULL ELSE CAST(temperature_f AS DOUBLE) END AS temperature_f,
           CASE WHEN humidity_percent IS NULL OR humidity_percent = '' THEN NULL ELSE CAST(humidity_percent AS DOUBLE) END AS humidity_percent
    FROM bronze_lines
    WHERE file_key LIKE '%.csv.gz'
)
SELECT t.* FROM typed t SEMI JOIN affected_partitions a ON t.year = a.year AND t.month = a.month
