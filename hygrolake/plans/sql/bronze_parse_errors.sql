-- uses: normalize_timestamps
WITH checked AS (
    SELECT b.file_key, CAST(b.line_no AS INTEGER) AS line_no, b."timestamp", b.temperature_c, b.temperature_f, b.humidity_percent,
           n.valid AS ts_ok,
           (b.temperature_c IS NULL OR b.temperature_c = '' OR lower(b.temperature_c) = 'nan'
            OR regexp_full_match(b.temperature_c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS c_ok,
           (b.temperature_f IS NULL OR b.temperature_f = '' OR lower(b.temperature_f) = 'nan'
            OR regexp_full_match(b.temperature_f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS f_ok,
           (b.humidity_percent IS NULL OR b.humidity_percent = '' OR lower(b.humidity_percent) = 'nan'
            OR regexp_full_match(b.humidity_percent, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS h_ok
    FROM bronze_lines b
    JOIN normalize_timestamps n ON n.file_key = b.file_key AND n.line_no = b.line_no
    WHERE b.file_key LIKE '%.csv.gz'
)
SELECT file_key, line_no,
       CASE WHEN NOT ts_ok THEN 'timestamp' WHEN NOT c_ok THEN 'temperature_c' WHEN NOT f_ok THEN 'temperature_f' ELSE 'humidity_percent' END AS field,
       CASE WHEN NOT ts_ok THEN "timestamp" WHEN NOT c_ok THEN temperature_c WHEN NOT f_ok THEN temperature_f ELSE humidity_percent END AS raw_text
FROM checked
WHERE NOT (ts_ok AND c_ok AND f_ok AND h_ok)
