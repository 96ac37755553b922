SELECT *, sum(num_jobs) OVER (PARTITION BY day_date)::BIGINT AS day_job_outcomes
FROM (SELECT usage_date AS day_date, result_state, count(DISTINCT (workspace_id, job_id)) AS num_jobs
      FROM known_runs
      GROUP BY ALL)
