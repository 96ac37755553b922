SELECT cluster_name, sum(est_tot_dbu_cost) AS est_dbu_cost
FROM cost_by_cluster
GROUP BY ALL
