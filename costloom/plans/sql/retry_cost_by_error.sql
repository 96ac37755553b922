SELECT cluster_name, job_name, usage_date, result_state, state_message,
       sum(total_cost::DECIMAL(18, 4))::DOUBLE AS retry_cost
FROM run_weighted_cost
WHERE attempt_type = 'RETRY' AND usage_date BETWEEN DATE '2024-05-06' AND DATE '2024-05-15'
GROUP BY ALL
