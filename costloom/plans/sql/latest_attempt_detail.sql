WITH chosen AS (
    SELECT workspace_id, run_id FROM known_attempts WHERE attempt_number = 1
    QUALIFY start_time = max(start_time) OVER (PARTITION BY workspace_id, job_id)
)
SELECT task_id, workspace_id, job_id, job_name, run_id, task_index, task_key, attempt_number, result_state,
       state_message, start_time, execution_duration / 1000 AS duration_secs
FROM known_attempts
SEMI JOIN chosen USING (workspace_id, run_id)
