SELECT *,
       CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN temperature_c IS NULL OR isnan(temperature_c) OR temperature_c NOT BETWEEN -20 AND 60 THEN 'temperature_c_invalid'
            ELSE 'humidity_invalid' END AS reason
FROM readings
WHERE NOT ("timestamp" IS NOT NULL
           AND temperature_c IS NOT NULL AND NOT isnan(temperature_c) AND temperature_c BETWEEN -20 AND 60
           AND humidity_percent IS NOT NULL AND NOT isnan(humidity_percent) AND humidity_percent BETWEEN 0 AND 100)
