-- Longest run of consecutive rainy hours per place over the newest rows.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
rainy AS (
  SELECT city, latitude, longitude, timestamp,
         epoch_us(timestamp) - 3600000000 * row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY timestamp) AS island
  FROM latest WHERE is_rainy_hour
),
streaks AS (
  SELECT city, latitude, longitude, count(*) AS len, min(timestamp) AS start FROM rainy GROUP BY city, latitude, longitude, island
),
best AS (
  SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY len DESC, start) = 1
),
places AS (SELECT DISTINCT city, latitude, longitude FROM latest)
SELECT p.city, p.latitude, p.longitude, CAST(coalesce(b.len, 0) AS BIGINT) AS longest_rain_hours, b.start AS streak_start
FROM places p LEFT JOIN best b ON p.city = b.city AND p.latitude = b.latitude AND p.longitude = b.longitude
