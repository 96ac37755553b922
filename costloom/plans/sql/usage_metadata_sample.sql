SELECT record_id, price_start_time, unnest(usage_metadata)
FROM (SELECT * FROM priced_usage ORDER BY record_id, price_start_time LIMIT 100)
