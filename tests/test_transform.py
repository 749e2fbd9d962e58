"""Cleaning and enrichment rules of the transform, on small rows built here."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.labels import heat_index_category, weather_description, wind_category
from meteoflow.schemas import  RAW_HOURLY
from meteoflow.vocab import WEATHER_CODE_LABELS

WHEN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def raw(spark, rows):
    """Raw records from (timestamp, temperature, apparent, humidity, precipitation, wind, code) text tuples."""
    records = [(1, "A", "X", 1.0, 2.0, ts, t, h, p, w, c, a) for ts, t, a, h, p, w, c in rows]
    return spark.createDataFrame(records, RAW_HOURLY)


def test_all_labelled_codes(spark):
    df = spark.createDataFrame([(k,) for k in WEATHER_CODE_LABELS], "code bigint")
    got = dict(df.select("code", weather_description(F.col("code")).alias("d")).collect())
    assert got == WEATHER_CODE_LABELS


def test_label_functions_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),)], "v double")
    row = df.select(heat_index_category(F.col("v")).alias("h"), wind_category(F.col("v")).alias("w")).first()
    assert (row.h, row.w) == ("unknown", "unknown")


def test_reading_default(spark):
    from meteoflow.functions.parse import parse_reading

    df = spark.createDataFrame([("x",), ("2.5",), (None,)], "s string")
    assert [r.v for r in df.select(parse_reading(F.col("s"), default=0).alias("v")).collect()] == [0.0, 2.5, 0.0]
