-- One summary line per city with its dominant condition and comfort category.
WITH base AS (
  SELECT city, count(*) AS total_hours, min(date) AS first_date, max(date) AS last_date,
         CASE WHEN count(TRY_CAST(temperature_c AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 100 + count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 100 END AS avg_temp_c, max(apparent_temperature_c) AS max_apparent_c,
         CAST(round(sum(TRY_CAST(precipitation AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_rain_mm,
         CAST((2000 * (count(*) FILTER (WHERE is_rainy_hour)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 AS rainy_hour_pct
  FROM observations GROUP BY city
),
cond AS (
  SELECT city, weather_description AS top_condition FROM observations GROUP BY city, weather_description
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, weather_description NULLS FIRST) = 1
),
heat AS (
  SELECT city, heat_index_category AS top_heat_category FROM observations GROUP BY city, heat_index_category
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, heat_index_category NULLS FIRST) = 1
)
SELECT b.*, c.top_condition, h.top_heat_category FROM base b JOIN cond c USING (city) JOIN heat h USING (city)
