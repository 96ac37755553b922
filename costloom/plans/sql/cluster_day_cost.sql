SELECT usage_date, cluster_id, workspace_id, cluster_name, data_security_mode AS cluster_data_security_mode,
       cluster_source, sum(infra_units) / 1e16 AS day_cluster_est_infra_cost,
       sum(dbu_units) / 1e16 AS day_cluster_est_dbu_cost, sum(total_units) / 1e16 AS day_cluster_est_total_cost,
       task_ms::BIGINT AS day_cluster_task_exec_duration
FROM priced_usage
JOIN cluster_task_time USING (cluster_id, usage_date)
JOIN cluster_inventory USING (cluster_id)
GROUP BY ALL
