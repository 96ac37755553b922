-- Each item with the map m of its flattened values that aren't null.
SELECT *
FROM listed_items
LEFT JOIN (SELECT page_id, items_key, item_index, map_from_entries(list((column_name, value) ORDER BY column_name)) AS m
           FROM flatten_api_documents
           WHERE value IS NOT NULL
           GROUP BY ALL) USING (page_id, items_key, item_index)
