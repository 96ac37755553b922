SELECT minute::DATE AS metric_date, hour(minute)::INTEGER AS metric_hour, minute(minute)::INTEGER AS metric_minute,
       count(DISTINCT instance_id) AS num_instances, avg(cpu_wait_percent) AS cpu_wait_percent,
       100 * sum(memory_mb_used) / nullif(sum(tot_memory_mb), 0) AS perc_memory_used,
       sum(network_sent_bytes)::BIGINT AS network_sent_bytes,
       sum(network_received_bytes)::BIGINT AS network_received_bytes
FROM (SELECT *, time_metric_minute AT TIME ZONE 'UTC' AS minute FROM usage_minute_matrix)
GROUP BY minute
