-- The usable attempts in the last fetched item of each run.
WITH listed AS (
    SELECT workspace_id, job_id, run_id, passes_mark, task.key::INTEGER + 1 AS task_index,
           [IF(regexp_full_match(text, '[\s\pZ]*(nan)?[\s\pZ]*'), NULL, text)
            FOR text IN json_extract_string(json_normalize(task.value), [
                '$.task_key', '$.attempt_number', '$.cluster_instance.cluster_id', '$.start_time',
                '$.execution_duration', '$.state.result_state', '$.state.state_message'])] AS f
    FROM freshest_runs, json_each(item, '$.tasks') AS task
    WHERE task.type = 'OBJECT'
)
SELECT workspace_id, job_id, run_id, passes_mark, task_index,
       f[1] AS task_key, try_cast(f[2] AS INTEGER) AS attempt_number,
       f[3] AS cluster_id, try_cast(f[4] AS BIGINT) AS start_time, try_cast(f[5] AS BIGINT) AS execution_duration,
       f[6] AS result_state, f[7] AS state_message,
       workspace_id || '_' || run_id || '_' || task_key || '_' || attempt_number AS task_id
FROM listed
WHERE job_id IS NOT NULL AND task_id IS NOT NULL
QUALIFY task_index = min(task_index) OVER (PARTITION BY task_id)
