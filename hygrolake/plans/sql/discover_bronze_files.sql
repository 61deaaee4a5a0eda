SELECT key, size_bytes
FROM bronze_objects
WHERE key LIKE '%.csv.gz'
  AND key > coalesce((SELECT cursor_value FROM job_state WHERE job = 'silver_readings'), '')
