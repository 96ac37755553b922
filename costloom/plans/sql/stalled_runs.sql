SELECT workspace_id, run_id, job_id, epoch_ms(r.start_time) AT TIME ZONE 'UTC' AS start_time,
       snapshot_time AS last_loaded,
       (max(r.start_time) OVER (PARTITION BY workspace_id) - r.start_time) / 3600000 AS hours_behind_mark
FROM current_runs r
QUALIFY result_state IS NULL AND hours_behind_mark > 0
