SELECT date_trunc('hour', utc_start) AT TIME ZONE 'UTC' AS metric_date_hour, worker_driver,
       node_type AS machine_type, utc_start::DATE AS metric_date, hour(utc_start)::INTEGER AS metric_hour,
       count(DISTINCT instance_id) AS num_instances
FROM node_samples
GROUP BY 1, 2, 3, 4, 5
QUALIFY num_instances = max(num_instances) OVER (PARTITION BY metric_date_hour)
