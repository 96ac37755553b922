SELECT workspace_id, usage_date, sku_name, workspace_name, sum(dbu_units) / 1e16 AS est_tot_dbu_cost,
       sum(infra_units) / 1e16 AS est_tot_infra_cost, sum(total_units) / 1e16 AS est_total_cost
FROM priced_usage
JOIN workspaces USING (workspace_id)
GROUP BY ALL
