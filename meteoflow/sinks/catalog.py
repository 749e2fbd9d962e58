"""The stored observations as a named table with described columns, for reports that read tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from meteoflow.sinks.tables import conform_observations

DESCRIPTIONS = {
    "city": "Name of the place as the geocoder gave it",
    "country": "Country of the place, 'unknown' where the geocoder named none",
    "latitude": "Latitude of the place in degrees, north positive",
    "longitude": "Longitude of the place in degrees, east positive",
    "timestamp": "Hour of the reading on the place's own clock, without a time zone",
    "date": "Local date of the reading; the table is partitioned by it",
    "hour_of_day": "Local hour of the reading, 0 to 23",
    "temperature_c": "Air temperature 2 m above ground in degrees Celsius",
    "apparent_temperature_c": "Temperature as it feels, in degrees Celsius",
    "feels_like_delta": "Apparent minus air temperature in degrees Celsius, to 2 decimals",
    "relative_humidity_pct": "Relative humidity 2 m above ground in percent",
    "precipitation": "Precipitation of the hour in millimetres, 0 where unknown",
    "windspeed_kmh": "Wind speed 10 m above ground in kilometres per hour",
    "wmo_weather_code": "WMO code of the weather, -1 where unknown",
    "weather_description": "What the weather code stands for, 'unknown' for codes without a label",
    "heat_index_category": "Comfort band of the apparent temperature",
    "wind_category": "Strength band of the wind speed",
    "is_rainy_hour": "Whether any precipitation fell in the hour",
    "ingested_at": "Instant of the load that wrote the row",
}


def _quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def create_observations_table(spark: SparkSession, database: str, table: str, location: str | None = None) -> str:
    """Create the database and the table, partitioned by date, where they are absent; returns the table's name in SQL.

    `location` is the table's folder; by default it lies in the warehouse.
    """
    name = _quoted(database, table)
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()} COMMENT {text(DESCRIPTIONS[f.name])}" for f in OBSERVATIONS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (date)"
        + (f" LOCATION {text(location)}" if location else "")
    )
    return name


def publish_observations(observations: DataFrame, database: str, table: str, location: str | None = None) -> str:
    """Append rows to the named table, which is created if absent; returns its name in SQL, for `spark.table`."""
    spark = observations.sparkSession
    name = create_observations_table(spark, database, table, location)
    rows = conform_observations(observations).hint("rebalance", "date")
    rows.select(*spark.table(name).columns).write.insertInto(name)
    return name


def named_observations(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a named table in stored column order, as every report takes them."""
    return spark.table(name).select(*OBSERVATION_COLUMNS)


def data_dictionary(observations: DataFrame) -> DataFrame:
    """(position, column_name, data_type, description, row_count, null_count) for every column of a table."""
    fields = observations.schema.fields
    nulls = [F.count_if(F.col(f.name).isNull()).alias(f"_{k}") for k, f in enumerate(fields)]
    counts = observations.agg(F.count(F.lit(1)).alias("row_count"), *nulls)
    rows = [
        F.struct(
            F.lit(k + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.metadata.get("comment")).cast("string").alias("description"), F.col("row_count"), F.col(f"_{k}").alias("null_count"),
        )
        for k, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))
