SELECT count(DISTINCT job_run_id) AS num_job_runs, count(DISTINCT cluster_id) AS num_clusters,
       count(DISTINCT warehouse_id) AS num_warehouses, count(DISTINCT instance_pool_id) AS num_instance_pools,
       count(DISTINCT notebook_id) AS num_notebooks, count(DISTINCT dlt_pipeline_id) AS num_managed_flows
FROM (SELECT unnest(usage_metadata) FROM priced_usage)
