-- Place-days from first to last date with fewer than 24 hours that have a temperature.
WITH per_day AS (
  SELECT city, latitude, longitude, date,
         count(DISTINCT CASE WHEN temperature_c IS NOT NULL THEN hour_of_day END) AS hours_present
  FROM observations GROUP BY city, latitude, longitude, date
),
spans AS (SELECT city, latitude, longitude, min(date) AS lo, max(date) AS hi FROM per_day GROUP BY ALL),
days AS (
  SELECT city, latitude, longitude, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
)
SELECT d.city, d.latitude, d.longitude, d.date, CAST(coalesce(p.hours_present, 0) AS INTEGER) AS hours_present
FROM days d LEFT JOIN per_day p
  ON d.city = p.city AND d.latitude = p.latitude AND d.longitude = p.longitude AND d.date = p.date
WHERE coalesce(p.hours_present, 0) < 24
