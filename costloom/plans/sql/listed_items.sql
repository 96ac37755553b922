-- The objects that usable pages list.
WITH lists AS (
    SELECT page_id, fetched_at, nullif(regexp_extract(endpoint_url, 'adb-([0-9]+)', 1), '') AS workspace_id,
           list.key AS items_key, list.value AS elements
    FROM api_pages, json_each(IF(status_code = 200 AND json_valid(body), body, '{}')) AS list
    WHERE list.type = 'ARRAY'
      AND list.key IN ('jobs', 'runs', 'clusters', 'statuses', 'instance_pools', 'results', 'warehouses', 'objects')
), opened AS (
    SELECT *, [item FOR item IN flatten([IF(json_type(e) = 'ARRAY', json_extract(e, '$[*]'), [e])
                                         FOR e IN json_extract(elements, '$[*]')])
               IF json_type(item) = 'OBJECT'] AS items
    FROM lists
)
SELECT page_id, fetched_at, workspace_id, items_key, generate_subscripts(items, 1)::INTEGER AS item_index,
       unnest(items) AS item
FROM opened
