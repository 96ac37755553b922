SELECT job_run_creator,
       (sum(creator_cost::DECIMAL(18, 2)) FILTER (month(usage_date) = 4))::DOUBLE AS cost_2024_04,
       (sum(creator_cost::DECIMAL(18, 2)) FILTER (month(usage_date) = 5))::DOUBLE AS cost_2024_05
FROM chargeback_by_creator_day
GROUP BY 1
