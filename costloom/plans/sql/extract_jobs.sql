SELECT workspace_id, try_cast(m['job_id'] AS BIGINT) AS job_id, m['name'] AS name,
       m['creator_user_name'] AS creator_user_name, try_cast(m['created_time'] AS BIGINT) AS created_time,
       try_cast(m['max_concurrent_runs'] AS BIGINT) AS max_concurrent_runs, m['timeout_seconds'] AS timeout_seconds,
       m['tags'] AS tags, m['schedule'] AS schedule, m['pause_status'] AS pause_status,
       m['on_failure'] AS on_failure, m['kind'] AS kind
FROM flat_items
WHERE items_key = 'jobs'
