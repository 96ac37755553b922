WITH totals AS (
    SELECT workspace_id, job_id, job_name, count(DISTINCT IF(result_state <> 'SUCCESS', run_id, NULL)) AS failed_runs,
           sum(IF(result_state <> 'SUCCESS', round(total_cost * 1e4)::BIGINT, NULL)) AS n,
           sum(round(total_cost * 1e4)::BIGINT) AS d
    FROM run_costs
    GROUP BY ALL
)
SELECT workspace_id, job_id, job_name, failed_runs, n / 1e4 AS failed_cost, d / 1e4 AS total_cost,
       sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) / 1e4 AS failed_share
FROM totals
WHERE failed_runs > 0
