WITH cursor AS (
    SELECT CAST(cursor_value AS TIMESTAMP) AS c, saved_at AS s FROM job_state WHERE job = 'export_readings'
)
SELECT r.sensor_id, count(*) AS missed_rows, min(r."timestamp") AS earliest, max(r."timestamp") AS latest
FROM readings r, cursor
WHERE r."timestamp" IS NOT NULL AND r."timestamp" <= cursor.c AND r.received_at > cursor.s
GROUP BY r.sensor_id
