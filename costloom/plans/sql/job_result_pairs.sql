SELECT job_name, result_state, count(*) AS run_count, max(usage_date) AS last_day FROM known_runs GROUP BY ALL
