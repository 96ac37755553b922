SELECT r.workspace_id, r.run_id, r.cluster_id, r.usage_date, r.job_id, r.job_name, c.cluster_name,
       r.result_state, r.state_message, r.attempt_type, r.job_run_exec_duration,
       c.minutes AS cluster_day_exec_duration_mins,
       c.costs[1] AS infra_cost, c.costs[2] AS dbu_cost, c.costs[3] AS total_cost
FROM run_duration r
JOIN cost_of_task_time c
  ON c.cluster_id = r.cluster_id AND c.usage_date = r.usage_date
 AND c.ms IS NOT DISTINCT FROM r.job_run_exec_duration
