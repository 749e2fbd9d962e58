-- Forecast request parameters of every resolved plan entry.
WITH plan_lists AS (
  SELECT run_id, as_of, coalesce(days, 7) AS days,
         CASE WHEN cities IS NULL OR cities = '' THEN ['Chennai', 'Mumbai', 'Delhi', 'Bengaluru', 'Hyderabad']
              ELSE string_split(cities, ',') END AS entries
  FROM run_specs
),
plan AS (
  SELECT run_id, CAST(pos - 1 AS INTEGER) AS position, regexp_replace(entries[pos], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS city,
         CAST(as_of - days AS DATE) AS start_date, as_of AS end_date
  FROM (SELECT *, generate_subscripts(entries, 1) AS pos FROM plan_lists)
),
geo_ok AS (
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
)
SELECT p.run_id, p.position, r.latitude, r.longitude,
       'temperature_2m,relative_humidity_2m,precipitation,windspeed_10m,weathercode,apparent_temperature' AS hourly,
       strftime(p.start_date, '%Y-%m-%d') AS start_date, strftime(p.end_date, '%Y-%m-%d') AS end_date,
       'auto' AS timezone, 'iso8601' AS timeformat
FROM plan p JOIN resolved r ON p.run_id = r.run_id AND p.position = r.position
