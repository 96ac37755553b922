SELECT job_run_creator, usage_date, n / 1e4 AS creator_exec_duration_weighted_cluster_cost,
       sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) / 1e4 AS daily_pct_cost
FROM (SELECT *, sum(n) OVER (PARTITION BY usage_date) AS d FROM creator_daily_cost)
