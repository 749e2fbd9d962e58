-- Location cache merged with fresh geocoding results, one row per stripped query.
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
candidates AS (
  SELECT regexp_replace(query, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS query, location_id, city, country, latitude, longitude,
         CAST(requested_at AS TIMESTAMPTZ) AS cached_at, 0 AS src FROM resolving
  UNION ALL
  SELECT regexp_replace(query, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS query, location_id, city, country, latitude, longitude, cached_at, 1 AS src
  FROM known_locations
)
SELECT query, location_id, city, country, latitude, longitude, cached_at FROM candidates
WHERE query <> ''
QUALIFY row_number() OVER (PARTITION BY query ORDER BY cached_at DESC NULLS LAST, location_id DESC NULLS LAST,
                           src, latitude NULLS FIRST, longitude NULLS FIRST, city NULLS FIRST, country NULLS FIRST) = 1
