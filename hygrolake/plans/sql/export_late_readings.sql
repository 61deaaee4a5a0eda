WITH cursor AS (
    SELECT CAST(cursor_value AS TIMESTAMP) AS c, saved_at AS s FROM job_state WHERE job = 'export_readings'
)
SELECT r.sensor_id, r."timestamp", r.temperature_c, r.temperature_f, r.humidity_percent,
       strftime(r."timestamp", '%Y') AS year, strftime(r."timestamp", '%m') AS month
FROM readings r, cursor
WHERE r."timestamp" IS NOT NULL AND r."timestamp" <= cursor.c AND r.received_at > cursor.s
