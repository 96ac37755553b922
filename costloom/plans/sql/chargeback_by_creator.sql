WITH bills AS (
    SELECT job_run_creator, sign(sum(n)) * ((abs(sum(n)) + 50) // 100) AS cents, sum(sum(n)) OVER () AS d
    FROM creator_daily_cost
    WHERE usage_date BETWEEN DATE '2024-04-01' AND DATE '2024-05-01'
    GROUP BY 1
)
SELECT job_run_creator, sign(d) * ((abs(d) + 50) // 100) / 100 AS total_cluster_cost, cents / 100 AS creator_cost,
       sign(cents) * sign(d) * ((20000 * abs(cents) + abs(d)) // nullif(2 * abs(d), 0)) / 100 AS pct_attribution
FROM bills
