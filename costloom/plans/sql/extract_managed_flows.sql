SELECT workspace_id, m['pipeline_id'] AS pipeline_id, m['name'] AS name, m['state'] AS state,
       m['creator_user_name'] AS creator_user_name, m['latest_updates'] AS latest_updates
FROM flat_items
WHERE items_key = 'statuses'
