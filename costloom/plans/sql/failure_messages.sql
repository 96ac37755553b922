SELECT state_message, count(*) AS job_runs, count(DISTINCT (workspace_id, job_id)) AS jobs
FROM known_runs
WHERE result_state = 'FAILED' AND usage_date BETWEEN DATE '2024-04-17' AND DATE '2024-05-15'
GROUP BY 1
