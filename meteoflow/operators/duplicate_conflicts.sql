-- Place-hours whose repeated rows disagree in their readings.
WITH versions AS (
  SELECT city, latitude, longitude, timestamp, temperature_c, apparent_temperature_c, relative_humidity_pct,
         precipitation, windspeed_kmh, wmo_weather_code, count(*) AS n
  FROM observations GROUP BY ALL
)
SELECT city, latitude, longitude, timestamp, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS versions,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c
FROM versions GROUP BY city, latitude, longitude, timestamp HAVING count(*) >= 2
