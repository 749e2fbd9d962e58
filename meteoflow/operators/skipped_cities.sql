-- Plan entries that yielded no data, with the first failing check.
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
g AS (
  SELECT DISTINCT response_id, run_id, position, status, body FROM geocode_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, position ORDER BY response_id DESC) = 1
),
f AS (
  SELECT DISTINCT response_id, run_id, position, status, body FROM forecast_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, position ORDER BY response_id DESC) = 1
),
j AS (
  SELECT p.run_id, p.position, p.city, g.response_id AS g_id, g.status AS g_status, g.body AS g_body,
         CASE WHEN json_valid(g.body) AND json_type(g.body) = 'OBJECT' THEN g.body END AS gb,
         f.response_id AS f_id, f.status AS f_status, f.body AS f_body,
         CASE WHEN json_valid(f.body) THEN json_extract(f.body, '$.hourly') END AS fh
  FROM plan p
  LEFT JOIN g ON p.run_id = g.run_id AND p.position = g.position
  LEFT JOIN f ON p.run_id = f.run_id AND p.position = f.position
),
reasons AS (
  SELECT run_id, position, city,
    CASE WHEN g_id IS NULL THEN 'no_response'
         WHEN g_status IS DISTINCT FROM 200 OR g_body IS NULL THEN 'geocode_failed'
         WHEN gb IS NULL THEN 'bad_hit'
         WHEN json_type(gb, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(gb, '$.results') = 0 THEN 'no_results'
         WHEN json_extract_string(gb, '$.results[0].name') IS NULL OR try_cast(json_extract_string(gb, '$.results[0].latitude') AS DOUBLE) IS NULL OR try_cast(json_extract_string(gb, '$.results[0].longitude') AS DOUBLE) IS NULL THEN 'bad_hit'
         WHEN f_id IS NULL THEN NULL
         WHEN f_status IS DISTINCT FROM 200 OR f_body IS NULL THEN 'forecast_failed'
         WHEN fh IS NULL OR json_type(fh) = 'NULL' THEN 'no_hourly'
         WHEN json_type(fh, '$.time') IS DISTINCT FROM 'ARRAY' OR json_array_length(fh, '$.time') = 0 THEN 'empty_time'
    END AS reason
  FROM j
)
SELECT * FROM reasons WHERE reason IS NOT NULL
