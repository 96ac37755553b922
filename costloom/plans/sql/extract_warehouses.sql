SELECT workspace_id, m['id'] AS id, m['name'] AS name, m['cluster_size'] AS cluster_size,
       try_cast(m['max_num_clusters'] AS BIGINT) AS max_num_clusters,
       try_cast(m['auto_stop_mins'] AS BIGINT) AS auto_stop_mins,
       m['enable_serverless_compute'] AS enable_serverless_compute, m['creator_name'] AS creator_name,
       m['state'] AS state, m['tags'] AS tags
FROM flat_items
WHERE items_key = 'warehouses'
