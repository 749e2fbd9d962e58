-- Per load instant: rows whose place-hour an earlier load already stored.
WITH per_key AS (
  SELECT city, latitude, longitude, timestamp, ingested_at, count(*) AS n
  FROM observations WHERE ingested_at IS NOT NULL GROUP BY ALL
),
flagged AS (
  SELECT *, min(ingested_at) OVER (PARTITION BY city, latitude, longitude, timestamp) AS first_load FROM per_key
),
per_load AS (
  SELECT ingested_at, CAST(sum(n) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN ingested_at > first_load THEN n ELSE 0 END) AS BIGINT) AS already_stored
  FROM flagged GROUP BY ingested_at
)
SELECT ingested_at, rows, already_stored, CAST((2000 * (already_stored) + (rows)) // (2 * (rows)) AS DOUBLE) / 10 AS overlap_pct FROM per_load
