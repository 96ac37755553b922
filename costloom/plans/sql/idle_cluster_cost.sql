WITH loads AS (
    SELECT cluster_id, utc_start::DATE AS usage_date, count(*) AS sample_count,
           count(*) FILTER (cpu_user_percent < 10) AS idle_samples,
           avg(cpu_user_percent + cpu_system_percent) AS avg_load_percent
    FROM node_samples
    WHERE cpu_user_percent IS NOT NULL AND cpu_system_percent IS NOT NULL
    GROUP BY ALL
)
SELECT *, est_total_cost * idle_samples / sample_count AS idle_cost
FROM loads
JOIN (SELECT cluster_id, usage_date, sum(total_units) / 1e16 AS est_total_cost FROM priced_usage GROUP BY ALL)
    USING (cluster_id, usage_date)
