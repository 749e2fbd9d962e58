-- The 20 rows with the highest apparent temperature.
SELECT city, timestamp, temperature_c, apparent_temperature_c, feels_like_delta, heat_index_category, relative_humidity_pct FROM observations
ORDER BY apparent_temperature_c DESC NULLS LAST, city NULLS FIRST, timestamp NULLS FIRST, temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, heat_index_category NULLS FIRST, relative_humidity_pct NULLS FIRST
LIMIT 20
