SELECT sensor_id,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed_samples,
       count(*) AS total_samples,
       min(sampled_at) FILTER (WHERE error IS NOT NULL) AS first_failure,
       max(sampled_at) FILTER (WHERE error IS NOT NULL) AS last_failure,
       arg_max(error, (sampled_at, sample_id)) FILTER (WHERE error IS NOT NULL) AS last_error
FROM sensor_samples
GROUP BY sensor_id
HAVING count(*) FILTER (WHERE error IS NOT NULL) > 0
