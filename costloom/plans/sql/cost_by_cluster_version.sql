WITH versions AS (
    SELECT * FROM cluster_history
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id, change_time
        ORDER BY cluster_name DESC NULLS LAST, worker_node_type DESC NULLS LAST, worker_count DESC NULLS LAST) = 1
)
SELECT u.cluster_id, v.change_time, v.cluster_name, v.worker_node_type, v.worker_count,
       count(*) AS record_count, sum(u.total_units) / 1e16 AS est_total_cost
FROM priced_usage u
ASOF LEFT JOIN versions v ON u.cluster_id = v.cluster_id AND u.usage_start_time >= v.change_time
WHERE u.cluster_id IS NOT NULL
GROUP BY ALL
