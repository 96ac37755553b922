WITH records AS (
    SELECT usage_date, cluster_id, coalesce(total_units, 0) / 1e16 AS cost,
           coalesce(task_ms, 0) AS t, coalesce(run_ms, 0) AS r,
           cluster_id IN (SELECT cluster_id FROM cluster_history) AS known
    FROM priced_usage
    LEFT JOIN cluster_task_time USING (cluster_id, usage_date)
    LEFT JOIN (SELECT cluster_id, usage_date, sum(job_run_exec_duration) AS run_ms FROM run_duration GROUP BY ALL)
        USING (cluster_id, usage_date)
)
SELECT usage_date, sum(cost) AS billed_cost,
       sum(IF(cluster_id IS NULL, cost, 0)) AS no_cluster_cost,
       sum(IF(cluster_id IS NOT NULL AND NOT known, cost, 0)) AS unknown_cluster_cost,
       sum(IF(known AND t = 0, cost, 0)) AS no_task_cost,
       sum(IF(known AND t <> 0, cost * (t - r) / t, 0)) AS orphan_task_cost,
       sum(IF(known AND t <> 0, cost * r / t, 0)) AS apportioned_cost
FROM records
GROUP BY 1
