-- In ten-thousandths.
SELECT job_run_creator, usage_date, sum(round(exec_duration_weighted_cluster_cost * 1e4)::BIGINT) AS n
FROM creator_weighted_cost
GROUP BY ALL
