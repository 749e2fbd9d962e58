-- Array lengths and unparseable times of every distinct successful forecast body.
WITH fc AS (
  SELECT DISTINCT response_id, run_id, position, start_date, end_date, body
  FROM forecast_responses WHERE status = 200 AND body IS NOT NULL
),
fh AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.hourly') END AS h FROM fc
),
fn AS (
  SELECT *, coalesce(CASE WHEN json_type(h, '$.time') = 'ARRAY' THEN json_array_length(h, '$.time') END, 0) AS n FROM fh
)
SELECT response_id, run_id, position, CAST(n AS INTEGER) AS time_count,
       CAST(24 * (end_date - start_date + 1) AS INTEGER) AS expected_hours,
       CAST((CASE WHEN json_type(h, '$.temperature_2m') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.temperature_2m') < n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.relative_humidity_2m') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.relative_humidity_2m') < n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.precipitation') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.precipitation') < n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.windspeed_10m') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.windspeed_10m') < n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.weathercode') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.weathercode') < n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.apparent_temperature') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.apparent_temperature') < n THEN 1 ELSE 0 END) AS INTEGER) AS short_vars,
       CAST((CASE WHEN json_type(h, '$.temperature_2m') = 'ARRAY' AND json_array_length(h, '$.temperature_2m') > n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.relative_humidity_2m') = 'ARRAY' AND json_array_length(h, '$.relative_humidity_2m') > n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.precipitation') = 'ARRAY' AND json_array_length(h, '$.precipitation') > n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.windspeed_10m') = 'ARRAY' AND json_array_length(h, '$.windspeed_10m') > n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.weathercode') = 'ARRAY' AND json_array_length(h, '$.weathercode') > n THEN 1 ELSE 0 END) + (CASE WHEN json_type(h, '$.apparent_temperature') = 'ARRAY' AND json_array_length(h, '$.apparent_temperature') > n THEN 1 ELSE 0 END) AS INTEGER) AS long_vars,
       CAST(CASE WHEN n = 0 THEN 0 ELSE len(list_filter(json_extract_string(h, '$.time[*]'), lambda x: (CASE WHEN regexp_matches(regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$') THEN try_cast(regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TIMESTAMP) END) IS NULL)) END AS INTEGER) AS bad_times
FROM fn
