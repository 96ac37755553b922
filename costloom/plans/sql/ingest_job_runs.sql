SELECT workspace_id, run_id, id, job_id, creator_user_name, start_time, execution_duration, life_cycle_state,
       result_state, state_message, is_new
FROM (SELECT *, false AS is_new FROM current_runs
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM freshest_runs ANTI JOIN job_runs USING (workspace_id, run_id) WHERE passes_mark)
