SELECT metric_date, metric_hour, metric_minute, cpu_wait_percent FROM fleet_per_minute
