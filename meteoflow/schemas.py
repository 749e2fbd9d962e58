"""Fixed schemas of every table the job reads or writes. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from meteoflow.vocab import HOURLY_VARIABLES


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "BINARY": T.BinaryType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from 'name TYPE, name TYPE, ...' (all fields nullable)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


RUN_SPECS = _schema(
    "run_id BIGINT, cities STRING, days INT, as_of DATE, dry_run BOOLEAN, started_at TIMESTAMP"
)

GEOCODE_RESPONSES = _schema(
    "response_id BIGINT, run_id BIGINT, position INT, query STRING, requested_at TIMESTAMP, "
    "status INT, attempts INT, body STRING, error STRING"
)

FORECAST_RESPONSES = _schema(
    "response_id BIGINT, run_id BIGINT, position INT, latitude DOUBLE, longitude DOUBLE, "
    "start_date DATE, end_date DATE, requested_at TIMESTAMP, status INT, attempts INT, "
    "body STRING, error STRING"
)

KNOWN_LOCATIONS = _schema(
    "location_id BIGINT, query STRING, city STRING, country STRING, latitude DOUBLE, "
    "longitude DOUBLE, cached_at TIMESTAMP"
)

# Flat raw hourly record: location, local time as text and the six readings as text.
RAW_COLUMNS = [
    "run_id", "city", "country", "latitude", "longitude", "timestamp", *HOURLY_VARIABLES,
]
RAW_HOURLY = _schema(
    "run_id BIGINT, city STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
    "timestamp STRING, "
    + ", ".join(f"{v} STRING" for v in HOURLY_VARIABLES)
)

# The stored observation, in stored column order.
OBSERVATIONS = _schema(
    "city STRING, country STRING, latitude DOUBLE, longitude DOUBLE, timestamp TIMESTAMP_NTZ, "
    "date DATE, hour_of_day BIGINT, temperature_c DOUBLE, apparent_temperature_c DOUBLE, "
    "feels_like_delta DOUBLE, relative_humidity_pct DOUBLE, precipitation DOUBLE, "
    "windspeed_kmh DOUBLE, wmo_weather_code BIGINT, weather_description STRING, "
    "heat_index_category STRING, wind_category STRING, is_rainy_hour BOOLEAN, "
    "ingested_at TIMESTAMP"
)
OBSERVATION_COLUMNS = OBSERVATIONS.fieldNames()

# Raw reading name -> stored column name.
READING_RENAMES = {
    "temperature_2m": "temperature_c",
    "apparent_temperature": "apparent_temperature_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "windspeed_10m": "windspeed_kmh",
    "precipitation": "precipitation",
    "weathercode": "wmo_weather_code",
}

# A place is a name at a pair of coordinates; several places may share a name.
PLACE = ["city", "latitude", "longitude"]
# One stored hour of one place.
PLACE_HOUR = ["city", "latitude", "longitude", "timestamp"]

# Parsed JSON bodies. Readings are parsed as text so that one bad element does not
# null a whole array, and so that every value reaches the transform as landed.
# Geocoding hits are kept as raw JSON text first, so a malformed later hit cannot
# void the first one; only the first hit is then parsed, as a string map.
GEOCODE_BODY = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])
GEOCODE_HIT = T.MapType(T.StringType(), T.StringType())
HOURLY_BODY = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField(name, T.ArrayType(T.StringType())) for name in ["time", *HOURLY_VARIABLES]]
            ),
        )
    ]
)

LOAD_LOG = _schema("entry_id BIGINT, run_id BIGINT, phase STRING, logged_at TIMESTAMP, message STRING")

TABLES = {
    "load_log": LOAD_LOG,
    "run_specs": RUN_SPECS,
    "geocode_responses": GEOCODE_RESPONSES,
    "forecast_responses": FORECAST_RESPONSES,
    "raw_hourly": RAW_HOURLY,
    "observations": OBSERVATIONS,
    "known_locations": KNOWN_LOCATIONS,
}

# Continuously maintained tables.
DAILY_DIGEST = _schema(
    "city STRING, date DATE, avg_temp_c DOUBLE, min_temp_c DOUBLE, max_temp_c DOUBLE, "
    "avg_feels_like_c DOUBLE, avg_humidity_pct DOUBLE, total_precipitation_mm DOUBLE, "
    "rainy_hours BIGINT, avg_windspeed_kmh DOUBLE"
)
KEY_COUNTS = _schema("city STRING, timestamp TIMESTAMP_NTZ, row_count BIGINT")
HEAT_ALERTS = _schema(
    "city STRING, latitude DOUBLE, longitude DOUBLE, date DATE, first_hour TIMESTAMP_NTZ, "
    "danger_hours BIGINT, peak_apparent_c DOUBLE"
)
RAIN_HOURS = _schema("city STRING, latitude DOUBLE, longitude DOUBLE, timestamp TIMESTAMP_NTZ, precipitation DOUBLE")
SILENCES = _schema(
    "city STRING, latitude DOUBLE, longitude DOUBLE, silent_since TIMESTAMP, resumed_at TIMESTAMP, silent BOOLEAN"
)
JOINED_LOADS = _schema(
    "run_id BIGINT, position INT, city STRING, latitude DOUBLE, longitude DOUBLE, geocoded_at TIMESTAMP, "
    "forecast_at TIMESTAMP, forecast_status INT, hours INT"
)

# One quantile sketch of the temperatures per city and date.
TEMPERATURE_SUMMARIES = _schema("city STRING, date DATE, month DATE, readings BIGINT, sketch BINARY")
