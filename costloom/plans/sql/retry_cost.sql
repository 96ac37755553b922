SELECT cluster_name, job_name, sum(retry_cost::DECIMAL(18, 4))::DOUBLE AS retry_cost
FROM retry_cost_by_error
GROUP BY ALL
