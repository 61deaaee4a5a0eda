-- uses: discover_bronze_files
SELECT DISTINCT regexp_extract(key, '(^|/)year=([^/]*)/', 2) AS year,
                regexp_extract(key, '(^|/)month=([^/]*)/', 2) AS month
FROM discover_bronze_files
