SELECT usage_date AS day_date, result_state, job_name FROM known_runs
