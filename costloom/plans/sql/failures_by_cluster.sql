SELECT cluster_name, data_security_mode, count(*) AS tasks,
       count(DISTINCT (workspace_id, run_id)) AS job_runs, count(DISTINCT (workspace_id, job_id)) AS jobs
FROM known_attempts
JOIN cluster_inventory USING (cluster_id)
WHERE result_state = 'FAILED' AND usage_date BETWEEN DATE '2024-04-17' AND DATE '2024-05-15'
GROUP BY ALL
