SELECT * FROM job_runs
QUALIFY row_number() OVER (PARTITION BY workspace_id, run_id ORDER BY snapshot_time DESC) = 1
