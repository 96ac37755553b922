SELECT batch_number, workspace_id, try_cast(m['run_id'] AS BIGINT) AS run_id, try_cast(m['job_id'] AS BIGINT) AS job_id,
       try_cast(m['start_time'] AS BIGINT) AS start_time,
       try_cast(m['execution_duration'] AS BIGINT) AS execution_duration,
       try_cast(m['queue_duration'] AS BIGINT) AS queue_duration,
       m['life_cycle_state'] AS life_cycle_state, m['result_state'] AS result_state
FROM (SELECT DISTINCT IF(fetched_at < TIMESTAMPTZ '2024-05-24 00:00:00+00', 1, 2) AS batch_number, workspace_id, m
      FROM flat_items
      WHERE items_key = 'runs')
