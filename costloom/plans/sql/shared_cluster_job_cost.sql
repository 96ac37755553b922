SELECT cluster_name, job_name, workspace_name, date_trunc('month', usage_date)::DATE AS usage_month,
       cluster_data_security_mode,
       sum(exec_duration_weighted_cluster_cost::DECIMAL(18, 4))::DOUBLE AS est_tot_cost
FROM job_weighted_cost
GROUP BY ALL
