SELECT metric_date, metric_hour, metric_minute, num_instances FROM fleet_per_minute
