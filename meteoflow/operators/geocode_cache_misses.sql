-- Non-empty plan entries that no stripped cached query matches exactly.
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
)
SELECT run_id, position, city FROM plan
WHERE city <> '' AND NOT EXISTS (
  SELECT 1 FROM known_locations k WHERE regexp_replace(k.query, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = plan.city)
