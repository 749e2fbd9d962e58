-- Longest run of consecutive hours with apparent temperature at 32 or above, per place.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
marked AS (
  SELECT city, latitude, longitude, timestamp, coalesce(apparent_temperature_c >= 32, false) AS met FROM latest
),
islands AS (
  SELECT *, CASE WHEN met THEN epoch_us(timestamp) - 3600000000 * sum(CAST(met AS BIGINT)) OVER (
              PARTITION BY city, latitude, longitude ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS island
  FROM marked
),
streaks AS (
  SELECT city, latitude, longitude, count(*) FILTER (WHERE met) AS len, min(CASE WHEN met THEN timestamp END) AS start
  FROM islands GROUP BY city, latitude, longitude, island
)
SELECT city, latitude, longitude, CAST(len AS BIGINT) AS longest_heat_hours, start AS streak_start FROM streaks
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY len DESC, start NULLS FIRST) = 1
