-- Landed raw hourly records in the fixed raw layout.
SELECT run_id, city, country, latitude, longitude, timestamp, temperature_2m, relative_humidity_2m, precipitation, windspeed_10m, weathercode, apparent_temperature FROM raw_hourly
