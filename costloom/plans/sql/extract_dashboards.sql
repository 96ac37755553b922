SELECT workspace_id, m['id'] AS id, m['name'] AS name, m['is_draft'] AS is_draft, m['parent'] AS parent,
       m['tags'] AS tags, m['description'] AS description, m['run_as_role'] AS run_as_role,
       try_cast(m['refresh_hours'] AS DOUBLE) AS refresh_hours
FROM flat_items
WHERE items_key = 'results'
