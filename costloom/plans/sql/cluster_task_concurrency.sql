WITH pieces AS (
    SELECT cluster_id, start_time, start_time + execution_duration AS end_time,
           unnest(range(start_time // 86400000 * 86400000, start_time + execution_duration, 86400000)) AS midnight
    FROM known_attempts
    WHERE cluster_id IS NOT NULL AND start_time > 0 AND execution_duration > 0
), changes AS (
    SELECT cluster_id, midnight, greatest(start_time, midnight) AS instant, 1 AS change FROM pieces
    UNION ALL SELECT cluster_id, midnight, least(end_time, midnight + 86400000), -1 FROM pieces
), levels AS (
    SELECT cluster_id, midnight, sum(sum(change)) OVER in_order AS running,
           lead(instant) OVER in_order - instant AS ms
    FROM changes
    GROUP BY cluster_id, midnight, instant
    WINDOW in_order AS (PARTITION BY cluster_id, midnight ORDER BY instant)
)
SELECT cluster_id, epoch_ms(midnight)::DATE AS usage_date, sum(running * ms)::BIGINT AS task_ms,
       (sum(ms) FILTER (running > 0))::BIGINT AS busy_ms, max(running)::BIGINT AS peak_tasks
FROM levels
GROUP BY ALL
