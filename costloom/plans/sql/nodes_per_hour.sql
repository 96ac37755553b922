SELECT utc_start::DATE AS metric_date, hour(utc_start)::INTEGER AS metric_hour, worker_driver,
       count(DISTINCT instance_id) AS num_instances
FROM node_samples
GROUP BY ALL
