-- Climate by city, country and month with all subtotals.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
rows_ AS (
  SELECT country, city, CAST(date_trunc('month', date) AS DATE) AS month, (city, latitude, longitude) AS place,
         try_cast(temperature_c AS DECIMAL(18,6)) AS t, is_rainy_hour
  FROM latest
)
SELECT CASE grouping(country, city, month) WHEN 0 THEN 'city_month' WHEN 1 THEN 'city' WHEN 2 THEN 'country_month'
         WHEN 3 THEN 'country' WHEN 6 THEN 'month' ELSE 'all' END AS level,
       country, city, month, count(DISTINCT place) AS places, count(*) AS hours,
       CASE WHEN count(t) > 0 THEN CAST(sign(sum(t)) * ((abs(CAST(sum(t) * 1000000 AS HUGEINT)) * 200 + count(t) * 1000000) // (count(t) * 2000000)) AS DOUBLE) / 100 END AS avg_temp_c,
       CAST(round(min(t), 2) AS DOUBLE) AS min_temp_c, CAST(round(max(t), 2) AS DOUBLE) AS max_temp_c,
       CAST((count(*) FILTER (WHERE is_rainy_hour) * 2000 + count(*)) // (count(*) * 2) AS DOUBLE) / 10 AS rainy_hour_pct
FROM rows_
GROUP BY GROUPING SETS ((country, city, month), (country, city), (country, month), (country), (month), ())
HAVING count(*) > 0
