-- What a number of milliseconds costs on a cluster-day, for every such number that is charged.
WITH days AS (
    SELECT cluster_id, usage_date, [sum(infra_units), sum(dbu_units), sum(total_units)] AS units
    FROM priced_usage
    GROUP BY 1, 2
), charged AS (
    SELECT cluster_id, usage_date, job_run_exec_duration AS ms FROM run_duration
    UNION SELECT cluster_id, usage_date, job_runs_exec_duration FROM job_duration
    UNION SELECT cluster_id, usage_date, job_creator_exec_duration FROM creator_duration
), divisors AS (
    SELECT cluster_id, usage_date, nullif(task_ms, 0) * 1000000000000 AS d FROM cluster_task_time
)
SELECT cluster_id, usage_date, ms, cluster_name, data_security_mode,
       sign(ms) * ((abs(ms) + 3000) // 6000) / 10 AS minutes,
       [sign(n * ms) * sign(d) * ((2 * abs(n * ms) + abs(d)) // (2 * abs(d))) / 1e4 FOR n IN units] AS costs
FROM charged
JOIN days USING (cluster_id, usage_date)
JOIN divisors USING (cluster_id, usage_date)
JOIN cluster_inventory USING (cluster_id)
