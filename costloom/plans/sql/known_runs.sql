SELECT r.*, j.name AS job_name, epoch_ms(r.start_time)::DATE AS usage_date,
       to_timestamp(floor(r.start_time / 1000)) AS usage_ts
FROM current_runs r
JOIN (SELECT DISTINCT workspace_id, job_id, name FROM jobs) j USING (workspace_id, job_id)
