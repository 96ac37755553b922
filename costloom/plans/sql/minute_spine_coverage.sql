WITH minutes AS (
    SELECT workspace_id, minute::DATE AS metric_date, active,
           count(active) OVER (PARTITION BY workspace_id ORDER BY minute) AS stretch
    FROM (SELECT workspace_id, time_metric_minute AT TIME ZONE 'UTC' AS minute FROM minute_spine)
    LEFT JOIN (SELECT DISTINCT workspace_id, date_trunc('minute', utc_start) AS minute, 1 AS active FROM node_samples)
        USING (workspace_id, minute)
), stretches AS (
    SELECT workspace_id, metric_date, stretch, count(*) AS length, count(active) AS active FROM minutes GROUP BY ALL
)
SELECT workspace_id, metric_date, sum(length)::INTEGER AS spine_minutes, sum(active)::INTEGER AS active_minutes,
       max(length - active)::INTEGER AS longest_gap_minutes
FROM stretches
GROUP BY ALL
