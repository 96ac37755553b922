WITH records AS (
    SELECT usage_date, coalesce(total_units, 0) AS n, record_type = 'ORIGINAL' AS original,
           ingestion_date - usage_date AS delay
    FROM priced_usage
)
SELECT usage_date, sum(IF(original AND delay <= 1, n, 0)) / 1e16 AS on_time_cost,
       sum(IF(original AND delay > 1, n, 0)) / 1e16 AS late_cost, sum(IF(original, 0, n)) / 1e16 AS corrections,
       sum(n) / 1e16 AS final_cost, max(delay)::INTEGER AS days_to_settle
FROM records
GROUP BY 1
