SELECT workspace_id, job_id, job_run_creator, cluster_id, usage_date, result_state, state_message,
       task_retries, workspace_name, job_name, attempt_type,
       sum(job_run_exec_duration)::BIGINT AS job_runs_exec_duration
FROM run_duration
GROUP BY ALL
