-- Spells of rainy hours at most 6 hours apart, per place, over the newest rows.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
rainy AS (
  SELECT city, latitude, longitude, timestamp, precipitation,
         coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 6 HOUR, true) AS begins
  FROM latest WHERE precipitation > 0 AND NOT isnan(precipitation)
  WINDOW w AS (PARTITION BY city, latitude, longitude ORDER BY timestamp)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY city, latitude, longitude ORDER BY timestamp) AS spell FROM rainy
)
SELECT city, latitude, longitude, min(timestamp) AS spell_start, max(timestamp) AS spell_end, count(*) AS rainy_hours,
       CAST(round(sum(TRY_CAST(precipitation AS DECIMAL(38,6))), 2) AS DOUBLE) AS rain_mm
FROM numbered GROUP BY city, latitude, longitude, spell
