-- Heat streaks with the number of others in their country that share an hour with them, comparing all pairs.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
hot AS (
  SELECT *, epoch_us(timestamp) - 3600000000 * row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY timestamp) AS island
  FROM latest WHERE apparent_temperature_c >= 32 AND NOT isnan(apparent_temperature_c)
),
streaks AS (
  SELECT city, latitude, longitude, min(timestamp) AS streak_start, max(timestamp) AS streak_end, count(*) AS hours,
         max(apparent_temperature_c) AS peak_apparent_c
  FROM hot GROUP BY city, latitude, longitude, island
),
placed AS (
  SELECT s.*, l.country FROM streaks s JOIN latest l
  ON s.city = l.city AND s.latitude = l.latitude AND s.longitude = l.longitude AND s.streak_start = l.timestamp
)
SELECT city, latitude, longitude, country, streak_start, streak_end,
       CASE WHEN country <> 'unknown' THEN (SELECT count(*) FROM placed o WHERE o.country = p.country
         AND o.streak_start <= p.streak_end AND o.streak_end >= p.streak_start) - 1 END AS overlapping
FROM placed p
