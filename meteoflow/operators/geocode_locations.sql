-- One resolved place per distinct successful geocoding response, from its first hit.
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
)
SELECT response_id, run_id, position, query, location_id, city, country, latitude, longitude FROM resolving
