-- Daily digest per city and date from as_of - 7 days (variable 'as_of', default today).
SELECT city, date,
       CASE WHEN count(TRY_CAST(temperature_c AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 100 + count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 100 END AS avg_temp_c,
       CAST(round(min(TRY_CAST(temperature_c AS DECIMAL(38,6))), 2) AS DOUBLE) AS min_temp_c,
       CAST(round(max(TRY_CAST(temperature_c AS DECIMAL(38,6))), 2) AS DOUBLE) AS max_temp_c,
       CASE WHEN count(TRY_CAST(apparent_temperature_c AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(apparent_temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(apparent_temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 100 + count(TRY_CAST(apparent_temperature_c AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(apparent_temperature_c AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 100 END AS avg_feels_like_c,
       CASE WHEN count(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 10 + count(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 10 END AS avg_humidity_pct,
       CAST(round(sum(TRY_CAST(precipitation AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_precipitation_mm,
       count(*) FILTER (WHERE is_rainy_hour) AS rainy_hours,
       CASE WHEN count(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 10 + count(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 10 END AS avg_windspeed_kmh
FROM observations
WHERE date >= CAST(coalesce(getvariable('as_of'), current_date) AS DATE) - 7
GROUP BY city, date
ORDER BY date DESC, city
