SELECT workspace_id, job_id, task_key, job_name, max(attempt_number) AS max_attempts,
       avg(attempt_number) AS avg_attempts, max(execution_duration) / 1000 AS max_duration_secs,
       max(setup_duration) / 1000 AS max_setup_secs, max(cleanup_duration) / 1000 AS max_cleanup_secs
FROM known_attempts
WHERE attempt_number > 0
GROUP BY ALL
