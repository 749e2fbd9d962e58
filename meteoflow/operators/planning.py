"""Request planning: run specs -> one request per listed city and its date window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.text import strip_ws
from meteoflow.vocab import (
    DEFAULT_CITIES,
    DEFAULT_DAYS,
    FORECAST_TIMEFORMAT,
    FORECAST_TIMEZONE,
    FORECAST_URL,
    GEOCODING_PARAMS,
    GEOCODING_URL,
    HOURLY_VARIABLES,
)
from meteoflow.sources.http import params_map


def plan_requests(run_specs: DataFrame) -> DataFrame:
    """One row per entry of each run's comma-separated city list.

    Entries are stripped of surrounding Unicode white space; empty and repeated
    entries stay as their own rows, case and accents are kept. A null or empty list
    means the default cities. The window is [as_of - days, as_of], days defaulting
    to 7; a negative days gives a start after the end, which is kept.
    """
    entries = F.when(
        F.col("cities").isNull() | (F.col("cities") == ""),
        F.array(*[F.lit(c) for c in DEFAULT_CITIES]),
    ).otherwise(F.split(F.col("cities"), ",", -1))
    days = F.coalesce(F.col("days"), F.lit(DEFAULT_DAYS))
    exploded = run_specs.select(
        "run_id", F.posexplode(entries).alias("position", "entry"), days.alias("days"), "as_of"
    )
    return exploded.select(
        "run_id",
        F.col("position").cast("int").alias("position"),
        strip_ws(F.col("entry")).alias("city"),
        F.date_sub(F.col("as_of"), F.col("days")).alias("start_date"),
        F.col("as_of").alias("end_date"),
    )


def geocode_requests(plan: DataFrame) -> DataFrame:
    """The geocoding call for every plan entry: url and query parameters."""
    fixed = {k: F.lit(v) for k, v in GEOCODING_PARAMS.items()}
    return plan.select(
        "run_id", "position", "city",
        F.lit(GEOCODING_URL).alias("url"),
        params_map({"name": F.col("city"), **fixed}).alias("params"),
    )


def hourly_request_params(plan: DataFrame, resolved: DataFrame) -> DataFrame:
    """The hourly forecast request of every plan entry that geocoding resolved."""
    located = plan.join(resolved.select("run_id", "position", "latitude", "longitude"), ["run_id", "position"])
    return located.select(
        "run_id",
        "position",
        "latitude",
        "longitude",
        F.lit(",".join(HOURLY_VARIABLES)).alias("hourly"),
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.lit(FORECAST_TIMEZONE).alias("timezone"),
        F.lit(FORECAST_TIMEFORMAT).alias("timeformat"),
    )


def forecast_requests(params: DataFrame) -> DataFrame:
    """The forecast call (url and query parameters) of every hourly request."""
    names = ["latitude", "longitude", "hourly", "start_date", "end_date", "timezone", "timeformat"]
    return params.select(
        "run_id", "position",
        F.lit(FORECAST_URL).alias("url"),
        params_map({n: F.col(n) for n in names}).alias("params"),
    )


def geocode_cache_misses(plan: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Non-empty plan entries that no cached query (stripped) matches exactly."""
    cached = known_locations.select(strip_ws(F.col("query")).alias("city"))
    wanted = plan.where(F.col("city") != "").select("run_id", "position", "city")
    return wanted.join(cached, "city", "left_anti").select("run_id", "position", "city")


def incremental_plan(plan: DataFrame, resolved: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Shrink resolved plan entries to the days not yet stored for their place.

    The start moves to the date of the place's last stored hour (that day is fetched
    again); places without a watermark keep the planned start. Entries left with a
    start after the end are dropped.
    """
    located = plan.select("run_id", "position", "start_date", "end_date").join(
        resolved.select("run_id", "position", "city", "latitude", "longitude"), ["run_id", "position"]
    )
    marks = watermarks.select("city", "latitude", "longitude", "last_timestamp")
    joined = located.join(marks, ["city", "latitude", "longitude"], "left")
    start = F.when(
        F.col("last_timestamp").isNull(), F.col("start_date")
    ).otherwise(F.greatest(F.col("start_date"), F.to_date("last_timestamp")))
    return (
        joined.withColumn("start_date", start)
        .where(F.col("start_date") <= F.col("end_date"))
        .select("run_id", "position", "city", "latitude", "longitude", "start_date", "end_date")
    )
