SELECT * FROM job_runs_tasks
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY snapshot_time DESC) = 1
