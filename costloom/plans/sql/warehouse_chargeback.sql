WITH days AS (
    SELECT workspace_id, usage_date, coalesce(sum(total_units), 0) AS units
    FROM priced_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL
    GROUP BY ALL
), people AS (
    SELECT workspace_id, (start_time AT TIME ZONE 'UTC')::DATE AS usage_date, executed_by, count(*) AS statements,
           sum(epoch_us(end_time) - epoch_us(start_time)) AS micros
    FROM query_history
    WHERE end_time > start_time
    GROUP BY ALL
), shares AS (
    SELECT *, units * coalesce(micros, 1) AS n,
           coalesce(sum(micros) OVER (PARTITION BY workspace_id, usage_date), 1) * 1000000000000 AS d
    FROM days LEFT JOIN people USING (workspace_id, usage_date)
)
SELECT workspace_id, usage_date, executed_by, coalesce(statements, 0) AS statement_count,
       coalesce(micros, 0)::BIGINT AS statement_micros, units / 1e16 AS warehouse_cost,
       sign(n) * ((2 * abs(n) + d) // (2 * d)) / 1e4 AS user_cost
FROM shares
