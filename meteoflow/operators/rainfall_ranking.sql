-- Cities by total rainfall with rainy-hour counts and shares.
SELECT city, CAST(round(sum(TRY_CAST(precipitation AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_rain_mm,
       count(*) FILTER (WHERE is_rainy_hour) AS rainy_hours, count(*) AS total_hours,
       CAST((2000 * (count(*) FILTER (WHERE is_rainy_hour)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 AS rainy_hour_pct
FROM observations GROUP BY city ORDER BY total_rain_mm DESC, city
