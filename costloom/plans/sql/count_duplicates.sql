WITH keys AS (
    SELECT 'jobs' AS table_name, count(*) AS copies FROM jobs GROUP BY workspace_id, job_id
    UNION ALL SELECT 'job_runs', count(*) FROM job_runs GROUP BY workspace_id, run_id
    UNION ALL SELECT 'job_runs_tasks', count(*) FROM job_runs_tasks GROUP BY task_id
    UNION ALL SELECT 'cluster_history', count(*) FROM cluster_history GROUP BY cluster_id, change_time
    UNION ALL SELECT 'node_timeline', count(*) FROM node_timeline GROUP BY instance_id, start_time
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
       row_count - count(copies) AS surplus_rows
FROM (SELECT unnest(['jobs', 'job_runs', 'job_runs_tasks', 'cluster_history', 'node_timeline']) AS table_name)
LEFT JOIN keys USING (table_name)
GROUP BY 1
