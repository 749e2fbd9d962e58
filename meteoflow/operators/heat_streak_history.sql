-- Every run of consecutive hours with apparent temperature at 32 or above.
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
)
SELECT s.city, s.latitude, s.longitude, streak_start, streak_end, hours, peak_apparent_c,
       (SELECT min(h.timestamp) FROM hot h WHERE h.city = s.city AND h.latitude = s.latitude AND h.longitude = s.longitude
          AND h.timestamp BETWEEN streak_start AND streak_end AND h.apparent_temperature_c = peak_apparent_c) AS peak_at
FROM streaks s
