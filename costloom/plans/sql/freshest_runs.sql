-- The last fetched item of each run, and whether it starts at or after its workspace's mark.
SELECT workspace_id, try_cast(m['run_id'] AS BIGINT) AS run_id, workspace_id || '_' || run_id AS id,
       try_cast(m['job_id'] AS BIGINT) AS job_id, m['creator_user_name'] AS creator_user_name,
       try_cast(m['start_time'] AS BIGINT) AS start_time, try_cast(m['end_time'] AS BIGINT) AS end_time,
       try_cast(m['execution_duration'] AS BIGINT) AS execution_duration,
       m['life_cycle_state'] AS life_cycle_state, m['result_state'] AS result_state,
       m['state_message'] AS state_message, item, mark IS NULL OR start_time >= mark AS passes_mark,
       count(*) OVER run AS times_seen, min(fetched_at) OVER run AS first_seen, fetched_at AS last_seen
FROM flat_items
LEFT JOIN (SELECT workspace_id, max(start_time) AS mark FROM current_runs GROUP BY 1) USING (workspace_id)
WHERE items_key = 'runs' AND workspace_id IS NOT NULL AND run_id IS NOT NULL
WINDOW run AS (PARTITION BY workspace_id, run_id)
QUALIFY row_number() OVER (run ORDER BY fetched_at DESC, page_id DESC, item_index DESC) = 1
