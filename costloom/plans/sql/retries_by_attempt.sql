SELECT attempt_number, count(*) AS runs, ln(count(*)) AS log_runs,
       avg(COLUMNS('^(.*_duration)$')) / 1000 AS "\1_secs"
FROM current_attempts
WHERE attempt_number > 0
GROUP BY 1
