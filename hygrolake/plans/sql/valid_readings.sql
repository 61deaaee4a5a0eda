SELECT *
FROM readings
WHERE "timestamp" IS NOT NULL
  AND temperature_c IS NOT NULL AND NOT isnan(temperature_c) AND temperature_c BETWEEN -20 AND 60
  AND humidity_percent IS NOT NULL AND NOT isnan(humidity_percent) AND humidity_percent BETWEEN 0 AND 100
