SELECT (SELECT count(*) FROM job_runs SEMI JOIN jobs USING (workspace_id, job_id)) AS runs_with_job,
       (SELECT count(*) FROM job_runs ANTI JOIN jobs USING (workspace_id, job_id)) AS runs_without_job,
       (SELECT count(*) FROM job_runs ANTI JOIN job_runs_tasks USING (workspace_id, run_id)) AS runs_without_tasks,
       (SELECT count(*) FROM job_runs_tasks ANTI JOIN job_runs USING (workspace_id, run_id)) AS tasks_without_runs
