SELECT j.* EXCLUDE (job_runs_exec_duration), c.cluster_name, c.data_security_mode AS cluster_data_security_mode,
       j.job_runs_exec_duration, c.minutes AS cluster_day_exec_duration_mins,
       c.costs[3] AS exec_duration_weighted_cluster_cost
FROM job_duration j
JOIN cost_of_task_time c
  ON c.cluster_id = j.cluster_id AND c.usage_date = j.usage_date
 AND c.ms IS NOT DISTINCT FROM j.job_runs_exec_duration
