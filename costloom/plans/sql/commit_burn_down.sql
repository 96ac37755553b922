SELECT date_trunc('month', usage_date)::DATE AS usage_month,
       sum(list_units) / 1e16 AS list_dbu_cost,
       sum(sum(list_units)) OVER so_far / 1e16 AS list_dbu_cost_running_total,
       sum(dbu_units) / 1e16 AS est_dbu_cost,
       sum(sum(dbu_units)) OVER so_far / 1e16 AS est_dbu_cost_running_total
FROM priced_usage
JOIN workspaces USING (workspace_id)
WHERE usage_date BETWEEN DATE '2023-01-01' AND DATE '2024-05-15'
GROUP BY 1
WINDOW so_far AS (ORDER BY usage_month)
