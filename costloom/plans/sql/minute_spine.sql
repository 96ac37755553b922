SELECT workspace_id, unnest(generate_series(low, high, INTERVAL 1 MINUTE)) AT TIME ZONE 'UTC' AS time_metric_minute
FROM (SELECT workspace_id, date_trunc('minute', min(utc_start)) - INTERVAL 1 MINUTE AS low, max(utc_start) AS high
      FROM node_samples
      GROUP BY 1)
