WITH billed AS (
    SELECT *, unnest(['warehouse', 'pool', 'flow', 'notebook']) AS resource_type,
           unnest([usage_metadata.warehouse_id, usage_metadata.instance_pool_id,
                   usage_metadata.dlt_pipeline_id, usage_metadata.notebook_id]) AS resource_id
    FROM priced_usage
), listed AS (
    SELECT resource_type, m[id] AS resource_id, m[name] AS resource_name, m[owner] AS resource_owner, true AS found
    FROM flat_items
    JOIN (VALUES ('warehouses', 'warehouse', 'id', 'name', 'creator_name'),
                 ('instance_pools', 'pool', 'instance_pool_id', 'instance_pool_name', NULL),
                 ('statuses', 'flow', 'pipeline_id', 'name', 'creator_user_name'))
         AS kinds (items_key, resource_type, id, name, owner) USING (items_key)
    QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id
                               ORDER BY fetched_at DESC, page_id DESC, item_index DESC) = 1
    UNION ALL SELECT 'notebook', object_id::VARCHAR, path, NULL, true FROM ingest_workspace_objects
)
SELECT resource_type, resource_id, date_trunc('month', usage_date)::DATE AS usage_month, resource_name, resource_owner,
       found IS NOT NULL AS is_listed, count(*) AS record_count, sum(usage_quantity)::DOUBLE AS usage_quantity,
       sum(dbu_units) / 1e16 AS est_dbu_cost, sum(total_units) / 1e16 AS est_total_cost
FROM billed LEFT JOIN listed USING (resource_type, resource_id)
WHERE resource_id IS NOT NULL
GROUP BY ALL
