SELECT workspace_id, cluster_id, usage_date, sku_name, workspace_name, cluster_name,
       sum(dbu_units) / 1e16 AS est_tot_dbu_cost, sum(infra_units) / 1e16 AS est_tot_infra_cost,
       sum(total_units) / 1e16 AS est_total_cost
FROM priced_usage
JOIN workspaces USING (workspace_id)
JOIN cluster_inventory USING (cluster_id)
GROUP BY ALL
