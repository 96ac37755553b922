SELECT (SELECT count(*) FROM creator_duration) AS creator_duration_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM jobs WHERE COLUMNS(*) IS NOT NULL)) AS distinct_job_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_runs_named WHERE COLUMNS(*) IS NOT NULL)) AS distinct_run_rows
