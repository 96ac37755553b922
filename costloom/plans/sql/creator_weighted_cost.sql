SELECT p.* EXCLUDE (job_creator_exec_duration), c.cluster_name, p.job_creator_exec_duration,
       c.minutes AS cluster_day_exec_duration_mins, c.costs[3] AS exec_duration_weighted_cluster_cost
FROM creator_duration p
JOIN cost_of_task_time c
  ON c.cluster_id = p.cluster_id AND c.usage_date = p.usage_date
 AND c.ms IS NOT DISTINCT FROM p.job_creator_exec_duration
