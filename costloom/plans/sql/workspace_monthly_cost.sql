WITH ranked AS (
    SELECT workspace_name, est_dbu_cost AS all_months_dbu_cost,
           rank() OVER (ORDER BY est_dbu_cost DESC NULLS LAST)::INTEGER AS cost_rank
    FROM workspace_cost_ranking
)
SELECT workspace_name, strftime(usage_date, '%b %Y') AS usage_month, sum(dbu_units) / 1e16 AS est_dbu_cost,
       sum(total_units) / 1e16 AS est_total_cost, all_months_dbu_cost, cost_rank
FROM priced_usage
JOIN workspaces USING (workspace_id)
JOIN ranked USING (workspace_name)
GROUP BY ALL
