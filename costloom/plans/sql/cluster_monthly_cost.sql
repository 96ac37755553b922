SELECT c.cluster_name, date_trunc('month', c.usage_date)::DATE AS usage_month,
       sum(c.est_tot_dbu_cost) AS est_dbu_cost, sum(c.est_total_cost) AS est_total_cost,
       any_value(t.est_dbu_cost) AS all_months_dbu_cost
FROM cost_by_cluster c
JOIN cluster_cost_total t ON t.cluster_name IS NOT DISTINCT FROM c.cluster_name
GROUP BY 1, 2
