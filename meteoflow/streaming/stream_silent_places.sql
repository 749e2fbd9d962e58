-- Times of more than 7 days in which no load brought a later hour of a place than the loads before.
WITH loads AS (
  SELECT city, latitude, longitude, ingested_at, max(timestamp) AS hour FROM observations GROUP BY ALL
),
compared AS (
  SELECT *, max(hour) OVER (PARTITION BY city, latitude, longitude ORDER BY ingested_at
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM loads
),
news AS (
  SELECT city, latitude, longitude, ingested_at AS silent_since,
         lead(ingested_at) OVER (PARTITION BY city, latitude, longitude ORDER BY ingested_at) AS resumed_at
  FROM compared WHERE known IS NULL OR hour > known
)
SELECT * FROM news
WHERE coalesce(resumed_at, (SELECT max(ingested_at) FROM observations)) - silent_since > INTERVAL 7 DAY
