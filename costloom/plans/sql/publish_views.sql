SELECT 'v_jobs' AS view_name, count(*) AS row_count FROM jobs
UNION ALL SELECT 'v_workspaces', count(*) FROM workspaces
UNION ALL SELECT 'v_managed_flows', count(*) FROM extract_managed_flows
UNION ALL SELECT 'v_dashboards', count(*) FROM extract_dashboards
UNION ALL SELECT 'v_job_runs_named', count(*) FROM job_runs_named
UNION ALL SELECT 'v_run_tasks_named', count(*) FROM run_tasks_named
UNION ALL SELECT 'v_clusters_all', count(*) FROM clusters_all
UNION ALL SELECT 'v_cluster_inventory', count(*) FROM cluster_inventory
UNION ALL SELECT 'v_usage_cost', count(*) FROM usage_cost
UNION ALL SELECT 'v_run_duration', count(*) FROM run_duration
UNION ALL SELECT 'v_job_duration', count(*) FROM job_duration
UNION ALL SELECT 'v_creator_duration', count(*) FROM creator_duration
UNION ALL SELECT 'v_cluster_day_cost', count(*) FROM cluster_day_cost
UNION ALL SELECT 'v_run_weighted_cost', count(*) FROM run_weighted_cost
UNION ALL SELECT 'v_job_weighted_cost', count(*) FROM job_weighted_cost
UNION ALL SELECT 'v_creator_weighted_cost', count(*) FROM creator_weighted_cost
UNION ALL SELECT 'v_creator_daily_share', count(*) FROM creator_daily_share
UNION ALL SELECT 'v_tag_daily_share', count(*) FROM tag_daily_share
UNION ALL SELECT 'v_cost_by_workspace', count(*) FROM cost_by_workspace
UNION ALL SELECT 'v_cost_by_cluster', count(*) FROM cost_by_cluster
UNION ALL SELECT 'v_nodes_per_hour', count(*) FROM nodes_per_hour
UNION ALL SELECT 'v_peak_usage', count(*) FROM peak_usage
UNION ALL SELECT 'v_usage_minute_matrix', count(*) FROM usage_minute_matrix
