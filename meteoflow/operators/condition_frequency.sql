-- Hours and share of every stored weather label per city.
WITH counts AS (SELECT city, weather_description, count(*) AS hours FROM observations GROUP BY city, weather_description)
SELECT city, weather_description, hours, CAST((2000 * (hours) + (sum(hours) OVER (PARTITION BY city))) // (2 * (sum(hours) OVER (PARTITION BY city))) AS DOUBLE) / 10 AS pct
FROM counts ORDER BY city, hours DESC, weather_description
