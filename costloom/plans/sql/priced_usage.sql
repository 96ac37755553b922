-- Usage with its prices. Amounts named *_units are exact integers, in 10^-16 of the currency.
SELECT u.*, p.price_start_time, p.pricing['default'] AS price, u.usage_metadata.cluster_id AS cluster_id,
       date_trunc('month', u.usage_start_time AT TIME ZONE 'UTC')::DATE AS start_month,
       (u.usage_quantity * 10000)::HUGEINT * (price * 10000)::HUGEINT * 100000000 AS list_units,
       list_units * 765 // 1000 AS dbu_units,
       dbu_units * IF(start_month < DATE '2024-02-01', 65, 55) // 100 AS infra_units,
       dbu_units + infra_units AS total_units
FROM billing_usage u
JOIN list_prices p
  ON p.cloud = u.cloud AND p.sku_name = u.sku_name AND u.usage_start_time >= p.price_start_time
 AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
WHERE start_month BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
