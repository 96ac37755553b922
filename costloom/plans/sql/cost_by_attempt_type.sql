SELECT job_name, attempt_type, sum(total_cost::DECIMAL(18, 4))::DOUBLE AS total_cost
FROM run_costs
GROUP BY ALL
