SELECT sensor_id,
       "timestamp" AS read_at_utc,
       timezone('America/New_York', timezone('UTC', "timestamp")) AS read_at_local
FROM readings
