-- Every job passes the least cluster id it has heard of to the jobs that share a cluster with it.
WITH RECURSIVE uses AS (
    SELECT DISTINCT workspace_id || ' ' || job_id AS job, cluster_id FROM known_attempts WHERE cluster_id IS NOT NULL
), labels(job, group_id) USING KEY (job) AS (
    SELECT job, min(cluster_id) FROM uses GROUP BY 1
    UNION ALL
    SELECT there.job, min(heard.group_id)
    FROM (SELECT cluster_id, min(group_id) AS group_id FROM labels JOIN uses USING (job) GROUP BY 1) heard
    JOIN uses there USING (cluster_id)
    JOIN recurring.labels own ON own.job = there.job
    WHERE heard.group_id < own.group_id
    GROUP BY 1
)
SELECT DISTINCT cluster_id, group_id,
       count(DISTINCT cluster_id) OVER (PARTITION BY group_id) AS group_clusters,
       count(DISTINCT job) OVER (PARTITION BY group_id) AS group_jobs
FROM uses
JOIN labels USING (job)
