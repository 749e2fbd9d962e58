-- Per place: latest stored hour, latest load and row count.
SELECT city, latitude, longitude, max(timestamp) AS last_timestamp, max(ingested_at) AS last_ingested_at, count(*) AS rows
FROM observations GROUP BY city, latitude, longitude
