"""Fixed vocabulary of the weather job: default cities, API variables, labels and bands."""

from __future__ import annotations

# Cities used when a run asks for no city list, in request order.
DEFAULT_CITIES = ["Chennai", "Mumbai", "Delhi", "Bengaluru", "Hyderabad"]

# Look-back in days when a run gives none.
DEFAULT_DAYS = 7

# Hourly variables requested from the forecast service, in request order.
HOURLY_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "windspeed_10m",
    "weathercode",
    "apparent_temperature",
]

# Public endpoints of the geocoding and hourly-forecast services.
GEOCODING_URL = "https://geocoding-api.open-meteo.com/v1/search"
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# Fixed request settings of the two services.
GEOCODING_PARAMS = {"count": "1", "language": "en", "format": "json"}
FORECAST_TIMEZONE = "auto"
FORECAST_TIMEFORMAT = "iso8601"

# HTTP client settings: attempts per request, seconds per attempt, seconds of
# linear back-off per failed attempt (5 s, then 10 s).
MAX_ATTEMPTS = 3
REQUEST_TIMEOUT_S = 30
BACKOFF_S = 5

# WMO weather interpretation codes and their labels.
WEATHER_CODE_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    77: "Snow grains",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm w/ hail",
    99: "Thunderstorm w/ heavy hail",
}

# Comfort categories of the apparent temperature in °C: a reading at or above a
# bound gets its label, checked from the top; anything lower is "cold".
HEAT_INDEX_BANDS = [
    (54, "extreme danger"),
    (41, "danger"),
    (32, "extreme caution"),
    (27, "caution"),
    (10, "comfortable"),
]
HEAT_INDEX_FLOOR = "cold"

# Wind categories of the wind speed in km/h: a reading below a bound gets its
# label, checked from the bottom; anything higher is "storm".
WIND_BANDS = [
    (1, "calm"),
    (20, "light breeze"),
    (40, "moderate breeze"),
    (62, "strong breeze"),
    (89, "near gale"),
]
WIND_CEILING = "storm"

# Label for a missing reading and for a weather code without a label.
UNKNOWN = "unknown"
