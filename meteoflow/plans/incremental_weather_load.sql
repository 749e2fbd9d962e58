-- Rows of non-dry runs newer than their place's watermark, advanced run by run.
WITH geo_ok AS (
  SELECT DISTINCT response_id, run_id, position, query, requested_at, body
  FROM geocode_responses WHERE status = 200 AND body IS NOT NULL
),
geo_hit AS (
  SELECT response_id, run_id, position, query, requested_at, json_extract(body, '$.results[0]') AS h
  FROM geo_ok WHERE json_valid(body)
),
locs AS (
  SELECT response_id, run_id, position, query, requested_at,
         try_cast(json_extract_string(h, '$.id') AS BIGINT) AS location_id,
         json_extract_string(h, '$.name') AS city,
         CASE WHEN json_type(h, '$.country') IS NULL THEN 'unknown' ELSE json_extract_string(h, '$.country') END AS country,
         try_cast(json_extract_string(h, '$.latitude') AS DOUBLE) AS latitude,
         try_cast(json_extract_string(h, '$.longitude') AS DOUBLE) AS longitude
  FROM geo_hit WHERE json_type(h) = 'OBJECT'
),
resolving AS (
  SELECT * FROM locs WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
resolved AS (
  SELECT * FROM resolving
  QUALIFY row_number() OVER (PARTITION BY run_id, position ORDER BY response_id DESC) = 1
),
fc_ok AS (
  SELECT DISTINCT response_id, run_id, position, body
  FROM forecast_responses WHERE status = 200 AND body IS NOT NULL
),
fc_hourly AS (
  SELECT response_id, run_id, position, json_extract(body, '$.hourly') AS h
  FROM fc_ok WHERE json_valid(body)
),
fc_hours AS (
  SELECT response_id, run_id, position, h, unnest(range(CAST(json_array_length(h, '$.time') AS BIGINT))) AS i
  FROM fc_hourly WHERE json_type(h, '$.time') = 'ARRAY' AND json_array_length(h, '$.time') > 0
),
flat AS (
  SELECT f.response_id, f.run_id, f.position, CAST(f.i AS INTEGER) AS hour_index,
         r.city, r.country, r.latitude, r.longitude,
         json_extract_string(f.h, '$.time[' || f.i || ']') AS timestamp,
         json_extract_string(f.h, '$.temperature_2m[' || f.i || ']') AS temperature_2m,
         json_extract_string(f.h, '$.relative_humidity_2m[' || f.i || ']') AS relative_humidity_2m,
         json_extract_string(f.h, '$.precipitation[' || f.i || ']') AS precipitation,
         json_extract_string(f.h, '$.windspeed_10m[' || f.i || ']') AS windspeed_10m,
         json_extract_string(f.h, '$.weathercode[' || f.i || ']') AS weathercode,
         json_extract_string(f.h, '$.apparent_temperature[' || f.i || ']') AS apparent_temperature
  FROM fc_hours f JOIN resolved r ON f.run_id = r.run_id AND f.position = r.position
),
records AS (
  SELECT run_id, city, country, latitude, longitude, timestamp, temperature_2m, relative_humidity_2m, precipitation, windspeed_10m, weathercode, apparent_temperature FROM flat
  UNION ALL
  SELECT run_id, city, country, latitude, longitude, timestamp, temperature_2m, relative_humidity_2m, precipitation, windspeed_10m, weathercode, apparent_temperature FROM raw_hourly
),
parsed AS (
  SELECT run_id, started_at, city, country, latitude, longitude, started_at AS ing,
         CASE WHEN regexp_matches(regexp_replace(timestamp, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$') THEN try_cast(regexp_replace(timestamp, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(regexp_replace(temperature_2m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(regexp_replace(temperature_2m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(temperature_2m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t,
         CASE WHEN regexp_matches(regexp_replace(apparent_temperature, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(regexp_replace(apparent_temperature, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(apparent_temperature, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS a,
         CASE WHEN regexp_matches(regexp_replace(relative_humidity_2m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(regexp_replace(relative_humidity_2m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(relative_humidity_2m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS h,
         coalesce(CASE WHEN regexp_matches(regexp_replace(precipitation, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(regexp_replace(precipitation, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(precipitation, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS p,
         CASE WHEN regexp_matches(regexp_replace(windspeed_10m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(regexp_replace(windspeed_10m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(windspeed_10m, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS w,
         coalesce(try_cast(trunc(CASE WHEN regexp_matches(regexp_replace(weathercode, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(regexp_replace(weathercode, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(weathercode, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS BIGINT), -1) AS c
  FROM (SELECT r.*, s.started_at FROM records r JOIN run_specs s USING (run_id) WHERE s.dry_run = false)
),
enriched AS (
  SELECT run_id, started_at, city, country, latitude, longitude, ts AS timestamp, CAST(ts AS DATE) AS date,
         CAST(hour(ts) AS BIGINT) AS hour_of_day, t AS temperature_c, a AS apparent_temperature_c,
         round_even((a - t) * 100, 0) / 100 + 0.0 AS feels_like_delta,
         h AS relative_humidity_pct, p AS precipitation, w AS windspeed_kmh, c AS wmo_weather_code,
         CASE c WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog' WHEN 48 THEN 'Icy fog' WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle' WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 71 THEN 'Slight snow' WHEN 73 THEN 'Moderate snow' WHEN 75 THEN 'Heavy snow' WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Slight showers' WHEN 81 THEN 'Moderate showers' WHEN 82 THEN 'Violent showers' WHEN 85 THEN 'Slight snow showers' WHEN 86 THEN 'Heavy snow showers' WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm w/ hail' WHEN 99 THEN 'Thunderstorm w/ heavy hail' ELSE 'unknown' END AS weather_description,
         CASE WHEN a IS NULL OR isnan(a) THEN 'unknown' WHEN a >= 54 THEN 'extreme danger' WHEN a >= 41 THEN 'danger' WHEN a >= 32 THEN 'extreme caution' WHEN a >= 27 THEN 'caution' WHEN a >= 10 THEN 'comfortable' ELSE 'cold' END AS heat_index_category,
         CASE WHEN w IS NULL OR isnan(w) THEN 'unknown' WHEN w < 1 THEN 'calm' WHEN w < 20 THEN 'light breeze' WHEN w < 40 THEN 'moderate breeze' WHEN w < 62 THEN 'strong breeze' WHEN w < 89 THEN 'near gale' ELSE 'storm' END AS wind_category,
         p > 0 AS is_rainy_hour, CAST(ing AS TIMESTAMPTZ) AS ingested_at
  FROM parsed WHERE ts IS NOT NULL
),
wm AS (SELECT city, latitude, longitude, max(timestamp) AS mark FROM observations GROUP BY ALL),
per_run AS (
  SELECT city, latitude, longitude, run_id, started_at, max(timestamp) AS run_max FROM enriched GROUP BY ALL
),
windowed AS (
  SELECT city, latitude, longitude, run_id,
         max(run_max) OVER (PARTITION BY city, latitude, longitude ORDER BY started_at, run_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM per_run
),
thresholds AS (
  SELECT p.city, p.latitude, p.longitude, p.run_id, p.prev_max, w.mark
  FROM windowed p LEFT JOIN wm w ON p.city = w.city AND p.latitude = w.latitude AND p.longitude = w.longitude
)
SELECT e.city, e.country, e.latitude, e.longitude, e.timestamp, e.date, e.hour_of_day, e.temperature_c, e.apparent_temperature_c, e.feels_like_delta, e.relative_humidity_pct, e.precipitation, e.windspeed_kmh, e.wmo_weather_code, e.weather_description, e.heat_index_category, e.wind_category, e.is_rainy_hour, e.ingested_at FROM enriched e
JOIN thresholds t ON e.city = t.city AND e.latitude = t.latitude AND e.longitude = t.longitude AND e.run_id = t.run_id
WHERE (t.mark IS NULL OR e.timestamp > t.mark) AND (t.prev_max IS NULL OR e.timestamp > t.prev_max)
