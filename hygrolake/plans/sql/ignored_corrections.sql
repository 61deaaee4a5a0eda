-- uses: normalize_timestamps
WITH typed AS (
    SELECT regexp_extract(b.file_key, '(^|/)year=([^/]*)/', 2) AS year,
           regexp_extract(b.file_key, '(^|/)month=([^/]*)/', 2) AS month,
           b.sensor_id, n.timestamp_utc AS "timestamp", b.file_key, b.line_no,
           CAST(nullif(b.temperature_c, '') AS DOUBLE) AS c, CAST(nullif(b.temperature_f, '') AS DOUBLE) AS f,
           CAST(nullif(b.humidity_percent, '') AS DOUBLE) AS h
    FROM bronze_lines b
    JOIN normalize_timestamps n ON n.file_key = b.file_key AND n.line_no = b.line_no
    WHERE b.file_key LIKE '%.csv.gz' AND n.valid
),
versions AS (
    SELECT year, month, sensor_id, "timestamp",
           first(struct_pack(k := file_key, c := c, f := f, h := h) ORDER BY file_key, line_no) AS a,
           last(struct_pack(k := file_key, c := c, f := f, h := h) ORDER BY file_key, line_no) AS z
    FROM typed GROUP BY ALL
)
SELECT year, month, sensor_id, "timestamp", a.k AS kept_file_key, z.k AS latest_file_key,
       a.c AS temperature_c, z.c AS latest_temperature_c, a.f AS temperature_f, z.f AS latest_temperature_f,
       a.h AS humidity_percent, z.h AS latest_humidity_percent
FROM versions
WHERE a.c IS DISTINCT FROM z.c OR a.f IS DISTINCT FROM z.f OR a.h IS DISTINCT FROM z.h
