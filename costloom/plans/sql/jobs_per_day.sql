SELECT usage_date AS run_date, count(DISTINCT (workspace_id, job_id)) AS num_jobs FROM run_duration GROUP BY 1
