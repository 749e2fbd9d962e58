-- Per city and month over the newest row per place and hour.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
)
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS hours,
       CASE WHEN count(TRY_CAST(temperature_c AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 100 + count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 100 END AS avg_temp_c,
       CAST(round(min(TRY_CAST(temperature_c AS DECIMAL(38,6))), 2) AS DOUBLE) AS min_temp_c,
       CAST(round(max(TRY_CAST(temperature_c AS DECIMAL(38,6))), 2) AS DOUBLE) AS max_temp_c,
       CAST(round(sum(TRY_CAST(precipitation AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_rain_mm,
       CAST((2000 * (count(*) FILTER (WHERE is_rainy_hour)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 AS rainy_hour_pct
FROM latest GROUP BY city, month ORDER BY city, month
