SELECT workspace_name, sum(dbu_units) / 1e16 AS est_dbu_cost
FROM priced_usage
JOIN workspaces USING (workspace_id)
GROUP BY ALL
