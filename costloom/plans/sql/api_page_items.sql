SELECT page_id, items_key, item_index, workspace_id, len(json_keys(item))::INTEGER AS member_count,
       json_normalize(item)::VARCHAR AS document
FROM listed_items
