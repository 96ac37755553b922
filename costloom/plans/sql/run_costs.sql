SELECT * FROM run_weighted_cost WHERE usage_date BETWEEN DATE '2024-04-01' AND DATE '2024-05-15'
