WITH changes AS (
    SELECT f.*, IF(s.run_id IS NULL, 'inserted', 'updated') AS change_type
    FROM freshest_runs f
    LEFT JOIN current_runs s ON s.workspace_id = f.workspace_id AND s.run_id = f.run_id
    WHERE s.run_id IS NULL OR s.result_state IS NULL AND f.result_state IS NOT NULL
)
SELECT workspace_id, run_id, job_id, start_time, end_time, execution_duration, result_state, state_message, change_type
FROM (SELECT *, 'kept' AS change_type FROM current_runs ANTI JOIN changes USING (workspace_id, run_id)
      UNION ALL BY NAME
      SELECT * FROM changes)
