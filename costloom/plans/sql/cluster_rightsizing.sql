WITH loads AS (
    SELECT cluster_id, worker_driver, node_type, count(*) AS sample_count,
           ceil(round(quantile_cont(ceil(least(cpu, 100)), 0.95), 6))::INTEGER AS busy_cpu_percent,
           ceil(round(quantile_cont(ceil(least(mem_used_percent, 100)), 0.95), 6))::INTEGER AS busy_mem_percent
    FROM (SELECT *, cpu_user_percent + cpu_system_percent AS cpu FROM node_samples)
    WHERE cpu >= 0 AND mem_used_percent >= 0 AND NOT isnan(cpu) AND NOT isnan(mem_used_percent)
    GROUP BY 1, 2, 3
)
SELECT loads.*, other.node_type AS recommended_node_type,
       own.core_count - other.core_count AS cores_saved_per_machine
FROM loads
JOIN node_types own ON own.node_type = loads.node_type
LEFT JOIN node_types other
  ON busy_cpu_percent * own.core_count <= 80 * other.core_count
 AND busy_mem_percent * own.memory_mb <= 80 * other.memory_mb
QUALIFY row_number() OVER (PARTITION BY cluster_id, worker_driver, loads.node_type
                           ORDER BY other.core_count, other.memory_mb, other.node_type) = 1
