SELECT items_key, column_name,
       arg_max(value_type, list_position(['bigint', 'double', 'string'], value_type)) AS column_type,
       document_count, count(value) AS non_null_count, count(value) = 0 AS all_null
FROM flatten_api_documents
JOIN (SELECT items_key, count(*) AS document_count FROM listed_items GROUP BY 1) USING (items_key)
GROUP BY ALL
