WITH recent AS (
    SELECT * FROM known_runs WHERE usage_date BETWEEN DATE '2024-04-15' AND DATE '2024-05-15'
), busiest AS (
    SELECT workspace_id, job_id, count(*) AS num_runs FROM recent GROUP BY ALL ORDER BY 3 DESC, 2, 1 LIMIT 50
)
SELECT workspace_id, job_id, to_timestamp(start_time // 60000 * 60) AS usage_minute, result_state, job_name,
       usage_date, num_runs, avg(execution_duration / 1000) AS duration_secs
FROM recent
JOIN busiest USING (workspace_id, job_id)
GROUP BY ALL
