WITH billed AS (
    SELECT workspace_id, usage_date, sum(total_units) AS n,
           (sign(n) * ((abs(n) + 50000000000000) // 100000000000000))::BIGINT AS cents
    FROM priced_usage
    GROUP BY 1, 2
), days AS (
    SELECT workspace_id, usage_date, coalesce(cents, 0) AS cents
    FROM (SELECT workspace_id,
                 unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE AS usage_date
          FROM billed
          GROUP BY 1)
    LEFT JOIN billed USING (workspace_id, usage_date)
), compared AS (
    SELECT d.workspace_id, d.usage_date, d.cents, median(b.cents) AS median,
           greatest(max(b.cents), 4 * quantile_cont(b.cents, 0.75) - 3 * quantile_cont(b.cents, 0.25)) AS most
    FROM days d
    JOIN days b ON b.workspace_id = d.workspace_id AND b.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1
    GROUP BY 1, 2, 3
    HAVING count(*) = 28
)
SELECT workspace_id, usage_date, workspace_name, cents / 100 AS est_total_cost, median / 100 AS median_cost,
       most / 100 AS expected_at_most
FROM compared
JOIN workspaces USING (workspace_id)
WHERE cents > most
