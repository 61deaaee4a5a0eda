-- uses: incremental_extract
SELECT *, strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month FROM incremental_extract
