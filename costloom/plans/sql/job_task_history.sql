WITH most_retried AS (
    SELECT workspace_id, job_id FROM known_attempts WHERE attempt_number > 0
    GROUP BY 1, 2 ORDER BY count(*) DESC, 2, 1 LIMIT 1
)
SELECT task_id, workspace_id, job_id, job_name, run_id, task_index, task_key, state_message, start_time
FROM known_attempts
SEMI JOIN (SELECT * FROM known_runs JOIN most_retried USING (workspace_id, job_id)) USING (workspace_id, run_id)
