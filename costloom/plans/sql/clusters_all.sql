SELECT h.cluster_id, h.cluster_name, max(h.change_time) AS last_change_time,
       coalesce(p.data_security_mode, '') AS data_security_mode,
       p.cluster_source, p.spark_version, p.state, p.last_activity_time
FROM cluster_history h
LEFT JOIN clusters_pinned p USING (cluster_id)
GROUP BY ALL
