SELECT workspace_id, run_id, job_id, job_name, creator_user_name, usage_date, usage_ts,
       execution_duration, result_state, state_message
FROM known_runs
