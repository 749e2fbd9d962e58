-- Per city, its 3 rows with the highest apparent temperature, ranked.
WITH ranked AS (
  SELECT city, timestamp, temperature_c, apparent_temperature_c, feels_like_delta, heat_index_category, relative_humidity_pct, row_number() OVER (PARTITION BY city ORDER BY apparent_temperature_c DESC NULLS LAST, timestamp NULLS FIRST, temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, heat_index_category NULLS FIRST, relative_humidity_pct NULLS FIRST) AS rank
  FROM observations
)
SELECT city, CAST(rank AS INTEGER) AS rank, timestamp, temperature_c, apparent_temperature_c, feels_like_delta,
       heat_index_category, relative_humidity_pct
FROM ranked WHERE rank <= 3
