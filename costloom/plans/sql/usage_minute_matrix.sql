SELECT workspace_id, instance_id, node_type, date_trunc('minute', utc_start) AT TIME ZONE 'UTC' AS time_metric_minute,
       sum(network_received_bytes)::BIGINT AS network_received_bytes,
       sum(network_sent_bytes)::BIGINT AS network_sent_bytes,
       sum(memory_mb)::BIGINT AS tot_memory_mb, sum(core_count)::BIGINT AS tot_cpu_cores,
       avg(mem_used_percent) AS mem_used_percent, avg(mem_used_percent / 100 * memory_mb) AS memory_mb_used,
       avg(COLUMNS('^(cpu_.*_percent)$')) AS "\1",
       avg(COLUMNS('^(cpu_.*)_percent$') / 100 * core_count) AS "\1_cores_used"
FROM node_samples
JOIN node_types USING (node_type)
GROUP BY 1, 2, 3, 4
