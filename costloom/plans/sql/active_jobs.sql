SELECT 'all' AS grain, NULL::VARCHAR AS workspace_name, NULL::DATE AS run_date, num_jobs FROM active_job_count
UNION ALL SELECT 'workspace', workspace_name, NULL, num_jobs FROM jobs_per_workspace
UNION ALL SELECT 'day', NULL, run_date, num_jobs FROM jobs_per_day
