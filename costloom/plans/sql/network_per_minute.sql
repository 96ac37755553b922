SELECT metric_date, metric_hour, metric_minute, network_sent_bytes, network_received_bytes FROM fleet_per_minute
