-- Per load instant: rows, oldest and newest hour, hours from the oldest hour (as UTC) to the load.
SELECT ingested_at, count(*) AS rows, min(timestamp) AS oldest, max(timestamp) AS newest,
       (epoch_us(ingested_at) - epoch_us(min(timestamp))) / 3600000000.0 AS max_lag_hours
FROM observations WHERE ingested_at IS NOT NULL GROUP BY ingested_at
