WITH times AS (
    SELECT 'billing_usage' AS table_name, workspace_id, usage_start_time AS time FROM billing_usage
    UNION ALL SELECT 'node_timeline', workspace_id, start_time FROM node_timeline
    UNION ALL SELECT 'query_history', workspace_id, start_time FROM query_history
    UNION ALL SELECT 'job_runs', workspace_id, epoch_ms(start_time) AT TIME ZONE 'UTC' FROM job_runs
)
SELECT table_name, 'workspace' AS mark_level, workspace_id, max(time) AS mark FROM times GROUP BY ALL
UNION ALL
SELECT table_name, 'table', NULL, max(time)
FROM (SELECT unnest(['billing_usage', 'node_timeline', 'query_history', 'job_runs']) AS table_name)
LEFT JOIN times USING (table_name)
GROUP BY 1
