"""Hourly forecast bodies of parallel arrays -> one raw record per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.parse import parse_local_timestamp
from meteoflow.operators.landing import drop_landed_copies, with_parsed_json
from meteoflow.schemas import HOURLY_BODY
from meteoflow.vocab import HOURLY_VARIABLES


# From the end of the last match on: whole strings and all else that isn't a number, then a number.
_NEXT_NUMBER = r'\G((?:[^"0-9\-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def with_numbers_as_text(body: F.Column) -> F.Column:
    """JSON text with each number put in quotes, so that parsing keeps it as written (1.10, 1e1, long ones)."""
    return F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"')


def flatten_bodies(responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Explode forecast bodies (one row per response) into one row per element of hourly.time.

    `responses` needs response_id, run_id, position and body; `resolved` gives the
    place (city, country, latitude, longitude) per (run_id, position). The join runs
    at response grain, before the explode multiplies the rows.
    """
    parsed = (
        with_parsed_json(
            responses.select("response_id", "run_id", "position", with_numbers_as_text(F.col("body")).alias("body")), "body", HOURLY_BODY, "_parsed"
        )
        .select("response_id", "run_id", "position", F.col("_parsed.hourly").alias("h"))
        .where(F.size(F.col("h.time")) > 0)
    )
    place = resolved.select("run_id", "position", "city", "country", "latitude", "longitude")
    located = parsed.join(place, ["run_id", "position"])
    exploded = located.select(
        "response_id", "run_id", "position", "city", "country", "latitude", "longitude", "h",
        F.posexplode("h.time").alias("hour_index", "timestamp"),
    )
    return exploded.select(
        "response_id",
        "run_id",
        "position",
        F.col("hour_index").cast("int").alias("hour_index"),
        "city",
        "country",
        "latitude",
        "longitude",
        "timestamp",
        *[F.get(F.col(f"h.{v}"), F.col("hour_index")).alias(v) for v in HOURLY_VARIABLES],
    )


def flatten_hourly(forecast_responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Raw hourly records from every successful, distinct forecast response of a resolved entry."""
    landed = drop_landed_copies(forecast_responses.select("response_id", "run_id", "position", "status", "body"))
    ok = landed.where((F.col("status") == 200) & F.col("body").isNotNull())
    return flatten_bodies(ok, resolved)


def response_completeness(forecast_responses: DataFrame) -> DataFrame:
    """Per distinct successful forecast body: array lengths against time, and unparseable times."""
    landed = drop_landed_copies(
        forecast_responses.select("response_id", "run_id", "position", "start_date", "end_date", "status", "body")
    )
    ok = landed.where((F.col("status") == 200) & F.col("body").isNotNull())
    with_h = with_parsed_json(ok, "body", HOURLY_BODY, "_parsed").select(
        "response_id", "run_id", "position", "start_date", "end_date", F.col("_parsed.hourly").alias("h")
    )
    n_time = F.coalesce(F.size("h.time"), F.lit(0))
    short = sum(
        (F.col(f"h.{v}").isNull() | (F.size(f"h.{v}") < n_time)).cast("int") for v in HOURLY_VARIABLES
    )
    long_ = sum(F.coalesce(F.size(f"h.{v}") > n_time, F.lit(False)).cast("int") for v in HOURLY_VARIABLES)
    bad = F.coalesce(F.size(F.filter("h.time", lambda t: parse_local_timestamp(t).isNull())), F.lit(0))
    return with_h.select(
        "response_id",
        "run_id",
        "position",
        n_time.cast("int").alias("time_count"),
        ((F.datediff("end_date", "start_date") + 1) * 24).cast("int").alias("expected_hours"),
        short.cast("int").alias("short_vars"),
        long_.cast("int").alias("long_vars"),
        bad.cast("int").alias("bad_times"),
    )
