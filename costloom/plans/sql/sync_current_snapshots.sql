WITH stored AS (
    SELECT 'jobs' AS table_name, workspace_id, job_id::VARCHAR AS entity_id, name AS old_name, true AS was FROM jobs
    UNION SELECT 'clusters_pinned', workspace_id, cluster_id, cluster_name, true FROM clusters_pinned
), latest_fetch AS (
    SELECT *, IF(items_key = 'jobs', 'jobs', 'clusters_pinned') AS table_name,
           IF(items_key = 'jobs', try_cast(m['job_id'] AS BIGINT)::VARCHAR, m['cluster_id']) AS entity_id,
           IF(items_key = 'jobs', m['name'], m['cluster_name']) AS new_name
    FROM flat_items
    WHERE items_key IN ('jobs', 'clusters') AND workspace_id IS NOT NULL AND entity_id IS NOT NULL
    QUALIFY fetched_at > max(fetched_at) OVER (PARTITION BY items_key) - INTERVAL 1 HOUR
), winners AS (
    SELECT * FROM latest_fetch
    QUALIFY row_number() OVER (PARTITION BY table_name, workspace_id, entity_id
                               ORDER BY fetched_at DESC, page_id DESC, item_index DESC) = 1
)
SELECT table_name, workspace_id, entity_id, old_name, new_name,
       CASE WHEN was IS NULL THEN 'added' WHEN page_id IS NULL THEN 'removed'
            WHEN old_name IS DISTINCT FROM new_name THEN 'renamed' ELSE 'kept' END AS change_type
FROM stored FULL JOIN winners USING (table_name, workspace_id, entity_id)
