SELECT task_id, workspace_id, job_id, run_id, task_key, task_index, attempt_number, cluster_id, start_time,
       execution_duration, result_state, state_message, is_new
FROM (SELECT *, false AS is_new FROM current_attempts
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM fetched_attempts ANTI JOIN job_runs_tasks USING (task_id) WHERE passes_mark)
