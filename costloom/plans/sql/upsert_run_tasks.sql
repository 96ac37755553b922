WITH changes AS (
    SELECT f.*, IF(s.task_id IS NULL, 'inserted', 'updated') AS change_type
    FROM fetched_attempts f
    LEFT JOIN current_attempts s ON s.task_id = f.task_id
    WHERE s.task_id IS NULL OR s.result_state IS NULL AND f.result_state IS NOT NULL
)
SELECT task_id, workspace_id, job_id, run_id, task_key, task_index, attempt_number, cluster_id, start_time,
       execution_duration, result_state, state_message, change_type
FROM (SELECT *, 'kept' AS change_type FROM current_attempts ANTI JOIN changes USING (task_id)
      UNION ALL BY NAME
      SELECT * FROM changes)
