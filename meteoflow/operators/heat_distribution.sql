-- Share of each city's hours per stored comfort category.
WITH counts AS (SELECT city, heat_index_category, count(*) AS hour_count FROM observations GROUP BY city, heat_index_category)
SELECT city, heat_index_category, hour_count, CAST((2000 * (hour_count) + (sum(hour_count) OVER (PARTITION BY city))) // (2 * (sum(hour_count) OVER (PARTITION BY city))) AS DOUBLE) / 10 AS pct_of_hours
FROM counts ORDER BY city, hour_count DESC, heat_index_category
