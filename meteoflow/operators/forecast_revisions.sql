-- Per place and hour, each re-load's readings minus those of the load before.
WITH loads AS (
    SELECT *
    FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY city, latitude, longitude, timestamp, ingested_at
        ORDER BY date NULLS FIRST, hour_of_day NULLS FIRST, temperature_c NULLS FIRST, apparent_temperature_c NULLS FIRST,
            feels_like_delta NULLS FIRST, relative_humidity_pct NULLS FIRST, precipitation NULLS FIRST, windspeed_kmh NULLS FIRST
    ) = 1
)
SELECT
    city, latitude, longitude, timestamp, ingested_at,
    lag(ingested_at) OVER before AS previous_ingested_at,
    temperature_c - lag(temperature_c) OVER before AS temperature_change,
    apparent_temperature_c - lag(apparent_temperature_c) OVER before AS apparent_change,
    relative_humidity_pct - lag(relative_humidity_pct) OVER before AS humidity_change,
    precipitation - lag(precipitation) OVER before AS precipitation_change,
    windspeed_kmh - lag(windspeed_kmh) OVER before AS windspeed_change
FROM loads
WINDOW before AS (PARTITION BY city, latitude, longitude, timestamp ORDER BY ingested_at)
QUALIFY previous_ingested_at IS NOT NULL
