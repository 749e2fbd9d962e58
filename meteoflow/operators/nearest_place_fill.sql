-- Missing temperatures with that of the nearest other place within 250 km at the same hour, comparing all places.
WITH latest AS (
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
QUALIFY row_number() OVER (
  PARTITION BY city, latitude, longitude, timestamp
  ORDER BY ingested_at DESC NULLS LAST, country NULLS FIRST, date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST, feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST, wmo_weather_code NULLS FIRST, weather_description NULLS FIRST, heat_index_category NULLS FIRST, wind_category NULLS FIRST, is_rainy_hour NULLS FIRST) = 1
),
placed AS (
  SELECT city, latitude, longitude, timestamp, CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS t,
         isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AS placed
  FROM latest
),
pairs AS (
  SELECT m.city, m.latitude, m.longitude, m.timestamp, d.t, d.city AS dc, d.latitude AS dla, d.longitude AS dlo,
         2 * 6371 * asin(sqrt(least(1, power(sin(radians(d.latitude - m.latitude) / 2), 2)
           + cos(radians(m.latitude)) * cos(radians(d.latitude)) * power(sin(radians(d.longitude - m.longitude) / 2), 2)))) AS km
  FROM placed m JOIN placed d ON m.timestamp = d.timestamp AND (m.city, m.latitude, m.longitude) <> (d.city, d.latitude, d.longitude)
  WHERE m.t IS NULL AND d.t IS NOT NULL AND m.placed AND d.placed
),
best AS (
  SELECT * FROM pairs WHERE km <= 250
  QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude, timestamp ORDER BY km, dc, dla, dlo) = 1
)
SELECT m.city, m.latitude, m.longitude, m.timestamp, b.t AS filled_temperature_c, b.dc AS donor_city,
       b.dla AS donor_latitude, b.dlo AS donor_longitude, b.km AS distance_km
FROM placed m LEFT JOIN best b USING (city, latitude, longitude, timestamp) WHERE m.t IS NULL
