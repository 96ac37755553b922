SELECT record_id, price_start_time, workspace_id, sku_name, usage_date, cluster_id,
       price::DOUBLE AS est_dbu_price, list_units / 1e16 AS list_dbu_cost, dbu_units / 1e16 AS est_dbu_cost,
       infra_units / 1e16 AS est_infra_cost, total_units / 1e16 AS est_total_cost
FROM priced_usage
