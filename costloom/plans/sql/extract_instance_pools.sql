SELECT workspace_id, m['instance_pool_id'] AS instance_pool_id, m['instance_pool_name'] AS instance_pool_name,
       m['node_type_id'] AS node_type_id, try_cast(m['min_idle_instances'] AS BIGINT) AS min_idle_instances,
       try_cast(m['max_capacity'] AS BIGINT) AS max_capacity, m['enable_elastic_disk'] AS enable_elastic_disk,
       m['stats'] AS stats
FROM flat_items
WHERE items_key = 'instance_pools'
