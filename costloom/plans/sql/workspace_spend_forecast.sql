-- With one dummy variable, least squares gives the pooled slope within weekdays and weekends, and a
-- line through the mean of each.
WITH costs AS (
    SELECT workspace_id, usage_date - DATE '2024-01-01' AS t, sum(est_tot_dbu_cost) AS cost
    FROM cost_by_workspace
    WHERE usage_date BETWEEN DATE '2024-01-01' AND DATE '2024-05-15'
    GROUP BY ALL
), days AS (
    SELECT workspace_id, t, t % 7 >= 5 AS weekend, coalesce(cost, 0) AS y
    FROM (SELECT workspace_id, unnest(range(166)) AS t FROM (SELECT DISTINCT workspace_id FROM costs))
    LEFT JOIN costs USING (workspace_id, t)
), kinds AS (
    SELECT workspace_id, weekend, avg(t) AS mean_t, avg(y) AS mean_y,
           sum(regr_sxy(y, t)) OVER whole / sum(regr_sxx(y, t)) OVER whole AS daily_trend
    FROM days
    WHERE t < 136
    GROUP BY 1, 2
    WINDOW whole AS (PARTITION BY workspace_id)
)
SELECT workspace_id, DATE '2024-01-01' + t::INTEGER AS forecast_date, daily_trend,
       mean_y + daily_trend * (t - mean_t) AS forecast_cost,
       sum(forecast_cost) OVER (PARTITION BY workspace_id ORDER BY t) AS forecast_running_total
FROM days
JOIN kinds USING (workspace_id, weekend)
WHERE t >= 136
