-- Per place, the 24 hours from a rainy hour on with the most rain.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
rain AS (
  SELECT city, latitude, longitude, timestamp, coalesce(try_cast(precipitation AS DECIMAL(18,6)), 0) AS rain FROM latest
),
windows AS (
  SELECT w.city, w.latitude, w.longitude, w.timestamp, sum(r.rain) AS total, count(*) AS n
  FROM rain w JOIN rain r ON w.city = r.city AND w.latitude = r.latitude AND w.longitude = r.longitude
   AND r.timestamp >= w.timestamp AND r.timestamp < w.timestamp + INTERVAL 24 HOUR
  WHERE w.rain > 0 GROUP BY ALL
),
best AS (
  SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY total DESC, timestamp) = 1
)
SELECT p.city, p.latitude, p.longitude, b.timestamp AS window_start, CAST(round(coalesce(b.total, 0), 2) AS DOUBLE) AS rain_mm, coalesce(b.n, 0) AS hours_stored
FROM (SELECT DISTINCT city, latitude, longitude FROM rain) p LEFT JOIN best b USING (city, latitude, longitude)
