WITH members AS (
    SELECT page_id, items_key, item_index, m.key, m.value, string_split(m.key, '.') AS parts
    FROM listed_items, json_each(item) AS m
), regrouped AS (
    SELECT page_id, items_key, item_index, key, value FROM members WHERE len(parts) = 1
    UNION ALL
    SELECT page_id, items_key, item_index, array_to_string(parts[:2], '.'),
           json_group_object(coalesce(array_to_string(parts[3:], '.'), ''), value)
    FROM members
    WHERE len(parts) > 1
    GROUP BY 1, 2, 3, 4
), marked AS (
    SELECT *, json_type(value) = 'OBJECT' AND items_key || ' ' || key IN (
        'jobs settings', 'jobs schedule', 'jobs deployment', 'jobs email_notifications', 'runs settings',
        'runs state', 'runs schedule', 'clusters azure_attributes', 'results options') AS promoted
    FROM regrouped
), flat AS (
    SELECT page_id, items_key, item_index, promoted, key AS path, key, value AS raw FROM marked WHERE NOT promoted
    UNION ALL
    SELECT page_id, items_key, item_index, promoted, m.key || '.' || child.key, child.key, child.value
    FROM marked m, json_each(m.value) AS child
    WHERE promoted
)
SELECT page_id, items_key, item_index, regexp_replace(key, '[^\pL\pN]+', '_', 'g') AS column_name,
       IF(regexp_full_match(raw ->> '$', '[\s\pZ]*(nan)?[\s\pZ]*'), NULL, json_normalize(raw) ->> '$') AS value,
       CASE WHEN value IS NULL THEN NULL
            WHEN json_type(raw) IN ('BIGINT', 'UBIGINT') THEN 'bigint'
            WHEN json_type(raw) = 'DOUBLE' THEN 'double'
            ELSE 'string' END AS value_type
FROM flat
WHERE NOT (items_key = 'runs' AND column_name = 'tasks')
QUALIFY row_number() OVER (PARTITION BY page_id, items_key, item_index, column_name ORDER BY promoted DESC, path DESC) = 1
