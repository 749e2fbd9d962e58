-- The stored table in stored column order.
SELECT city, country, latitude, longitude, timestamp, date, hour_of_day, temperature_c, apparent_temperature_c, feels_like_delta, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour, ingested_at FROM observations
