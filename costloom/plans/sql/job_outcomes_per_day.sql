SELECT DISTINCT day_date, day_job_outcomes FROM job_status_by_day
