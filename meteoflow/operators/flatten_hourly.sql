-- One raw record per element of hourly.time of every distinct successful forecast body.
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
)
SELECT * FROM flat
