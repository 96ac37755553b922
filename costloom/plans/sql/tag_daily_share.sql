WITH daily AS (
    SELECT custom_tags['x_Owner'] AS business_unit, usage_date, sum(dbu_units) AS n,
           sum(sum(dbu_units)) OVER (PARTITION BY usage_date) AS d
    FROM priced_usage
    GROUP BY 1, 2
)
SELECT business_unit, usage_date, n / 1e16 AS bu_cost, d / 1e16 AS total_cost,
       sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) / 1e4 AS period_pct_cost
FROM daily
