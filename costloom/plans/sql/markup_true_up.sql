WITH restated AS (
    SELECT *, dbu_units * CASE WHEN start_month < DATE '2024-03-01' THEN 65
                               WHEN start_month < DATE '2024-05-01' THEN 55
                               ELSE 75 END // 100 AS new_units
    FROM priced_usage
)
SELECT workspace_id, start_month AS usage_month, sum(infra_units) / 1e16 AS old_infra_cost,
       sum(new_units) / 1e16 AS new_infra_cost, sum(new_units - infra_units) / 1e16 AS adjustment
FROM restated
GROUP BY ALL
