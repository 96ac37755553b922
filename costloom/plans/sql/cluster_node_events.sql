SELECT cluster_name, cluster_id, instance_id, driver, start_time, cpu_user_percent, cpu_system_percent,
       cpu_wait_percent, mem_used_percent, mem_swap_percent, network_sent_bytes, network_received_bytes,
       disk_free_bytes
FROM (SELECT DISTINCT cluster_id, cluster_name FROM cluster_history WHERE cluster_name LIKE 'Shared%')
JOIN node_timeline USING (cluster_id)
