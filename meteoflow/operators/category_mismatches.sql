-- Stored labels that differ from the labels recomputed from the row's readings.
SELECT city, timestamp, ingested_at, 'heat_index_category' AS column_name, heat_index_category AS stored_value, CASE WHEN apparent_temperature_c IS NULL OR isnan(apparent_temperature_c) THEN 'unknown' WHEN apparent_temperature_c >= 54 THEN 'extreme danger' WHEN apparent_temperature_c >= 41 THEN 'danger' WHEN apparent_temperature_c >= 32 THEN 'extreme caution' WHEN apparent_temperature_c >= 27 THEN 'caution' WHEN apparent_temperature_c >= 10 THEN 'comfortable' ELSE 'cold' END AS expected_value
FROM observations WHERE heat_index_category IS DISTINCT FROM (CASE WHEN apparent_temperature_c IS NULL OR isnan(apparent_temperature_c) THEN 'unknown' WHEN apparent_temperature_c >= 54 THEN 'extreme danger' WHEN apparent_temperature_c >= 41 THEN 'danger' WHEN apparent_temperature_c >= 32 THEN 'extreme caution' WHEN apparent_temperature_c >= 27 THEN 'caution' WHEN apparent_temperature_c >= 10 THEN 'comfortable' ELSE 'cold' END)
UNION ALL
SELECT city, timestamp, ingested_at, 'wind_category' AS column_name, wind_category AS stored_value, CASE WHEN windspeed_kmh IS NULL OR isnan(windspeed_kmh) THEN 'unknown' WHEN windspeed_kmh < 1 THEN 'calm' WHEN windspeed_kmh < 20 THEN 'light breeze' WHEN windspeed_kmh < 40 THEN 'moderate breeze' WHEN windspeed_kmh < 62 THEN 'strong breeze' WHEN windspeed_kmh < 89 THEN 'near gale' ELSE 'storm' END AS expected_value
FROM observations WHERE wind_category IS DISTINCT FROM (CASE WHEN windspeed_kmh IS NULL OR isnan(windspeed_kmh) THEN 'unknown' WHEN windspeed_kmh < 1 THEN 'calm' WHEN windspeed_kmh < 20 THEN 'light breeze' WHEN windspeed_kmh < 40 THEN 'moderate breeze' WHEN windspeed_kmh < 62 THEN 'strong breeze' WHEN windspeed_kmh < 89 THEN 'near gale' ELSE 'storm' END)
UNION ALL
SELECT city, timestamp, ingested_at, 'weather_description' AS column_name, weather_description AS stored_value, CASE wmo_weather_code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog' WHEN 48 THEN 'Icy fog' WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle' WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 71 THEN 'Slight snow' WHEN 73 THEN 'Moderate snow' WHEN 75 THEN 'Heavy snow' WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Slight showers' WHEN 81 THEN 'Moderate showers' WHEN 82 THEN 'Violent showers' WHEN 85 THEN 'Slight snow showers' WHEN 86 THEN 'Heavy snow showers' WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm w/ hail' WHEN 99 THEN 'Thunderstorm w/ heavy hail' ELSE 'unknown' END AS expected_value
FROM observations WHERE weather_description IS DISTINCT FROM (CASE wmo_weather_code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog' WHEN 48 THEN 'Icy fog' WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle' WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 71 THEN 'Slight snow' WHEN 73 THEN 'Moderate snow' WHEN 75 THEN 'Heavy snow' WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Slight showers' WHEN 81 THEN 'Moderate showers' WHEN 82 THEN 'Violent showers' WHEN 85 THEN 'Slight snow showers' WHEN 86 THEN 'Heavy snow showers' WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm w/ hail' WHEN 99 THEN 'Thunderstorm w/ heavy hail' ELSE 'unknown' END)
