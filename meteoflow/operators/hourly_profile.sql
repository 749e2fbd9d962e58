-- Mean temperature, humidity and wind per city and hour of day.
SELECT city, hour_of_day, CASE WHEN count(TRY_CAST(temperature_c AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 100 + count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(temperature_c AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 100 END AS avg_temp_c,
       CASE WHEN count(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 10 + count(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(relative_humidity_pct AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 10 END AS avg_humidity_pct, CASE WHEN count(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) > 0 THEN CAST(sign(CAST(sum(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 10 + count(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000) // (2 * count(TRY_CAST(windspeed_kmh AS DECIMAL(38,6))) * 1000000)) AS DOUBLE) / 10 END AS avg_windspeed_kmh
FROM observations GROUP BY city, hour_of_day ORDER BY city, hour_of_day
