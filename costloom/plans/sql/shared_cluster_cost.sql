SELECT cluster_name, usage_month, cluster_data_security_mode,
       sum(est_tot_cost::DECIMAL(18, 4))::DOUBLE AS est_tot_cost
FROM shared_cluster_job_cost
GROUP BY ALL
