-- One alert per place and day with an hour that feels like 41 degrees or more.
SELECT city, latitude, longitude, date, min(timestamp) AS first_hour,
       count(DISTINCT timestamp) AS danger_hours, max(apparent_temperature_c) AS peak_apparent_c
FROM observations
WHERE apparent_temperature_c >= 41 AND NOT isnan(apparent_temperature_c)
GROUP BY city, latitude, longitude, date
