SELECT cluster_id, usage_date, sum(execution_duration) AS task_ms
FROM known_attempts
GROUP BY ALL
