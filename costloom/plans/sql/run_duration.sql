SELECT workspace_id, run_id, a.cluster_id, a.usage_date, w.workspace_name, r.job_id, r.job_name,
       r.creator_user_name AS job_run_creator, r.result_state, r.state_message,
       count(*) FILTER (a.attempt_number > 0) AS task_retries,
       CASE WHEN max(a.attempt_number) > 0 THEN 'RETRY' ELSE 'INITIAL' END AS attempt_type,
       sum(a.execution_duration)::BIGINT AS job_run_exec_duration
FROM known_attempts a
JOIN known_runs r USING (workspace_id, run_id)
JOIN workspaces w USING (workspace_id)
GROUP BY ALL
