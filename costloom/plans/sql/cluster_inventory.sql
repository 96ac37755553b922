SELECT h.cluster_id, h.cluster_name, p.kind, coalesce(p.data_security_mode, '') AS data_security_mode,
       p.cluster_source, p.autoscale, p.spark_version, p.state, p.state_message,
       to_timestamp(floor(p.start_time / 1000)) AS start_time, p.init_scripts
FROM cluster_history h
LEFT JOIN clusters_pinned p USING (cluster_id)
QUALIFY row_number() OVER (PARTITION BY h.cluster_id ORDER BY h.change_time DESC, h.cluster_name DESC NULLS LAST) = 1
