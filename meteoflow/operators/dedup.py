"""Newest row per place and hour, merges into the stored table, and label backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.labels import feels_like_delta, heat_index_category, is_rainy, weather_description, wind_category
from meteoflow.functions.ordering import first_per_key, newest_first
from meteoflow.operators.transform import transform_observations
from meteoflow.schemas import OBSERVATION_COLUMNS, PLACE_HOUR

# Tie order after ingested_at: the remaining stored columns in stored order.
TIE_COLUMNS = [c for c in OBSERVATION_COLUMNS if c not in PLACE_HOUR and c != "ingested_at"]

PARTS = 200  # parts that tables are dealt into; with more, Spark sorts a file's rows before it shuffles them


def up_to(columns: Sequence[str]) -> list[str]:
    """The tie columns up to the last of `columns`.

    Rows that are equal in all of these also agree in `columns`, so the rest can't change what is picked.
    """
    return TIE_COLUMNS[: 1 + max(TIE_COLUMNS.index(c) for c in columns)]


def dealt_by_day(observations: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """`columns` of every row and its `day`, with all rows of a city and day in one task.

    Groups by city, day and more, such as a place and hour, need no further shuffle and no
    sort before this one, so a task holds a part of the shuffled rows and never all rows
    of a large file.
    """
    return dealt(observations.withColumn("day", F.to_date("timestamp")), ["city", "day"], [*columns, "day"])


def dealt(observations: DataFrame, by: Sequence[str], columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """`columns` of every row, with all rows that agree in `by` in one task.

    `columns` holds `by`, the place and hour, and the readings behind each label. What follows
    from a row's other columns, as labels do, is only sent for rows that say otherwise.
    A table is dealt into PARTS parts, of which Spark joins small ones, whatever the session's
    number of shuffle partitions: with few, a task's share of a large table would be large,
    and with many, a task would first sort all rows of a large file.
    """
    follows = {name: value for name, value in _following(observations).items() if name in columns}
    same = reduce(and_, (F.col(name).eqNullSafe(value) for name, value in follows.items()))
    if "feels_like_delta" in follows:  # -0.0 equals 0.0, but isn't what would be put in its place
        same &= F.coalesce(F.col("feels_like_delta").cast("string") != "-0.0", F.lit(True))
    said = F.when(~same, F.struct(*follows)).alias("said")
    rows = observations.select(*(c for c in columns if c not in follows), said)
    if rows.isStreaming:
        rows = rows.repartition(*by)
    else:
        rows = rows.hint("rebalance", PARTS, *by)
    restored = {name: F.when(F.col("said").isNull(), value).otherwise(F.col(f"said.{name}")) for name, value in follows.items()}
    return rows.select(*(restored[c].alias(c) if c in restored else c for c in columns))


def dealt_by_city(hours: DataFrame) -> DataFrame:
    """`hours` with all rows of a city in one task, for what follows a place through time.

    They are dealt into PARTS parts that stay apart, as the hours of a large table pack
    so well that Spark would join many millions of them for one task.
    """
    return hours.repartition(PARTS, "city")


def latest_observations(observations: DataFrame, needed: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """One row per (city, latitude, longitude, timestamp): the newest by ingested_at.

    A null ingested_at counts as oldest; rows sharing the newest instant are ordered
    by the remaining stored columns, ascending, nulls first. City names compare
    exactly. With `needed`, only the place, the hour and these columns are returned, and
    only what settles them is shuffled.
    """
    ties = up_to([c for c in needed if c in TIE_COLUMNS])
    dealt = dealt_by_day(observations, [c for c in OBSERVATION_COLUMNS if c in (*PLACE_HOUR, *ties, "ingested_at")])
    latest = first_per_key(dealt, [*PLACE_HOUR, "day"], [newest_first(F.col("ingested_at")), *ties])
    return latest.select(*(c for c in OBSERVATION_COLUMNS if c in (*PLACE_HOUR, *needed)))


def upsert_observations(
    observations: DataFrame, raw: DataFrame, ingested_at: datetime | Column | None = None
) -> DataFrame:
    """The stored table after merging a freshly transformed batch: newest row per place and hour.

    Re-running with the same batch and ingested_at yields the same table.
    """
    batch = transform_observations(raw, ingested_at)
    return latest_observations(observations.select(*OBSERVATION_COLUMNS).unionByName(batch))


def _following(observations: DataFrame) -> dict[str, Column]:
    """What a load writes to the stored columns that follow from others."""
    return expected_labels(observations) | {
        "date": F.to_date("timestamp"),
        "hour_of_day": F.hour("timestamp").cast("bigint"),
        "feels_like_delta": feels_like_delta(F.col("apparent_temperature_c"), F.col("temperature_c")),
    }


def expected_labels(observations: DataFrame) -> dict[str, Column]:
    """The labels each stored row should carry, recomputed from its own readings."""
    return {
        "heat_index_category": heat_index_category(F.col("apparent_temperature_c")),
        "wind_category": wind_category(F.col("windspeed_kmh")),
        "weather_description": weather_description(F.col("wmo_weather_code")),
        "is_rainy_hour": is_rainy(F.col("precipitation")),
    }


def reclassify_categories(observations: DataFrame) -> DataFrame:
    """Every stored row with its labels and rain flag recomputed from its readings."""
    return observations.select(*OBSERVATION_COLUMNS).withColumns(expected_labels(observations))


def category_mismatches(observations: DataFrame) -> DataFrame:
    """One row per stored row and label column whose stored label differs from the recomputed one."""
    expected = expected_labels(observations)
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("stored_value"),
                expected[name].alias("expected_value"),
            )
            for name in ("heat_index_category", "wind_category", "weather_description")
        ]
    )
    exploded = observations.select("city", "timestamp", "ingested_at", F.explode(checks).alias("c"))
    return exploded.where(~F.col("c.stored_value").eqNullSafe(F.col("c.expected_value"))).select(
        "city", "timestamp", "ingested_at", "c.column_name", "c.stored_value", "c.expected_value"
    )
