SELECT count(DISTINCT (workspace_id, job_id)) AS num_jobs FROM run_duration
