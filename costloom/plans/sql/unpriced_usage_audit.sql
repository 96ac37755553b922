WITH records AS (
    SELECT date_trunc('month', usage_start_time AT TIME ZONE 'UTC')::DATE AS usage_month,
           cloud, sku_name, usage_quantity,
           (SELECT count(*) FROM list_prices p
            WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
              AND coalesce(u.usage_end_time <= p.price_end_time, true)) AS containing,
           (SELECT count(*) FROM list_prices p
            WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
              AND coalesce(u.usage_start_time < p.price_end_time, true)) AS at_start
    FROM billing_usage u
)
SELECT usage_month, cloud, sku_name,
       CASE WHEN usage_month NOT BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' THEN 'no_rate'
            WHEN containing = 1 THEN 'priced'
            WHEN containing > 1 THEN 'several_prices'
            WHEN at_start > 0 THEN 'spans_change'
            ELSE 'no_price' END AS status,
       count(*) AS record_count, sum(usage_quantity)::DOUBLE AS usage_quantity
FROM records
GROUP BY ALL
