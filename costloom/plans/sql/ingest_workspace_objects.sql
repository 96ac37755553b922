WITH objects AS (
    SELECT try_cast(m['object_id'] AS BIGINT) AS object_id, workspace_id, m['object_type'] AS object_type,
           m['path'] AS path, m['language'] AS language, try_cast(m['modified_at'] AS BIGINT) AS modified_at,
           IF(fetched_at < TIMESTAMPTZ '2024-05-24 00:00:00+00', 1, 2) AS load_number,
           (fetched_at, page_id, item_index) AS fetch_order, string_split(path, '/')[2:] AS steps
    FROM flat_items
    WHERE items_key = 'objects' AND workspace_id IS NOT NULL AND object_id IS NOT NULL
      AND path LIKE '/%' AND NOT list_contains(steps, '')
      AND CASE len(steps) WHEN 1 THEN object_type IS DISTINCT FROM 'DIRECTORY'
                          WHEN 2 THEN steps[1] <> 'Users'
                          WHEN 3 THEN steps[1] = 'Users' END
), first_load AS (
    SELECT * FROM objects WHERE load_number = 1
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetch_order DESC) = 1
), second_load AS (
    SELECT objects.*
    FROM objects
    LEFT JOIN (SELECT workspace_id, max(modified_at) AS mark FROM first_load GROUP BY 1) USING (workspace_id)
    WHERE load_number = 2 AND (mark IS NULL OR modified_at > mark)
      AND object_id NOT IN (SELECT object_id FROM first_load)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetch_order DESC) = 1
)
SELECT * EXCLUDE (fetch_order, steps) FROM (SELECT * FROM first_load UNION ALL SELECT * FROM second_load)
