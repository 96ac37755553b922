SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY snapshot_time DESC)::INTEGER AS copy_number,
       workspace_id, run_id, execution_duration, result_state, snapshot_time
FROM job_runs_tasks
QUALIFY copy_number > 1
