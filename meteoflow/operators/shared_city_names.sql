-- City names used by more than one coordinate pair.
WITH places AS (SELECT city, latitude, longitude, count(*) AS n FROM observations GROUP BY ALL),
per_city AS (SELECT city, count(*) AS places, CAST(sum(n) AS BIGINT) AS rows FROM places GROUP BY city),
countries AS (SELECT city, count(DISTINCT country) AS countries FROM observations GROUP BY city)
SELECT p.city, p.places, c.countries, p.rows FROM per_city p JOIN countries c USING (city) WHERE p.places > 1
