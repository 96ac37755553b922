SELECT metric_date, metric_hour, metric_minute, perc_memory_used FROM fleet_per_minute
