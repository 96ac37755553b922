SELECT CASE result_state WHEN 'MAXIMUM_CONCURRENT_RUNS_REACHED' THEN 'MAX CONCURRENT'
                         ELSE result_state END AS result_state,
       count(*) AS job_runs, count(DISTINCT (workspace_id, job_id)) AS jobs
FROM known_runs
WHERE usage_date BETWEEN DATE '2024-04-17' AND DATE '2024-05-15'
GROUP BY 1
