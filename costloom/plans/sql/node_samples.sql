SELECT *, start_time AT TIME ZONE 'UTC' AS utc_start,
       CASE WHEN driver THEN 'driver' ELSE 'worker' END AS worker_driver
FROM node_timeline
