-- Rows per city and code whose code has no label, including -1 and null.
SELECT city, wmo_weather_code, count(*) AS rows FROM observations
WHERE wmo_weather_code IS NULL OR wmo_weather_code NOT IN (0, 1, 2, 3, 45, 48, 51, 53, 55, 61, 63, 65, 71, 73, 75, 77, 80, 81, 82, 85, 86, 95, 96, 99)
GROUP BY city, wmo_weather_code
