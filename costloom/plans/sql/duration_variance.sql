-- The variance comes from whole numbers, so that equal variances tie.
WITH spreads AS (
    SELECT job_name,
           (count(ms) * sum(ms * ms) - sum(ms) * sum(ms)) / nullif(count(ms) * (count(ms) - 1), 0) / 1e6 AS variance,
           max(seconds) AS max_duration, min(seconds) AS min_duration, avg(seconds) AS avg_duration,
           quantile_cont(seconds, 0.25) AS q1_duration, quantile_cont(seconds, 0.5) AS median_duration,
           quantile_cont(seconds, 0.75) AS q3_duration
    FROM (SELECT *, execution_duration::HUGEINT AS ms, execution_duration / 1000 AS seconds FROM known_runs)
    WHERE result_state = 'SUCCESS' AND usage_date BETWEEN DATE '2024-03-16' AND DATE '2024-05-15'
    GROUP BY 1
)
SELECT job_name, row_number() OVER (ORDER BY variance DESC NULLS LAST, job_name NULLS LAST)::INTEGER AS variance_rank,
       * EXCLUDE (job_name)
FROM spreads
QUALIFY variance_rank <= 10
