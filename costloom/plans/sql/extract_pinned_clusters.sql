SELECT workspace_id, m['cluster_id'] AS cluster_id, m['cluster_name'] AS cluster_name,
       m['data_security_mode'] AS data_security_mode, m['cluster_source'] AS cluster_source, m['kind'] AS kind,
       m['spark_version'] AS spark_version, m['state'] AS state, m['state_message'] AS state_message,
       m['autoscale'] AS autoscale, m['init_scripts'] AS init_scripts,
       try_cast(m['start_time'] AS BIGINT) AS start_time,
       try_cast(m['last_activity_time'] AS BIGINT) AS last_activity_time, m['availability'] AS availability,
       try_cast(m['first_on_demand'] AS BIGINT) AS first_on_demand,
       try_cast(m['spot_bid_max_price'] AS DOUBLE) AS spot_bid_max_price
FROM flat_items
WHERE items_key = 'clusters'
