SELECT task_id, workspace_id, job_id, run_id, job_name, task_key, attempt_number,
       CASE WHEN attempt_number > 0 THEN 'REPEAT' ELSE 'INITIAL' END AS attempt_type,
       cluster_id, usage_date, usage_ts, execution_duration, result_state
FROM known_attempts
