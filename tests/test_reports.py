"""Reports on a hand-computed set of seven raw rows, checking values and row order."""

from datetime import date, datetime, timezone

import pytest

WHEN = datetime(2024, 1, 11, tzinfo=timezone.utc)
AS_OF = date(2024, 1, 10)

# city, timestamp, temperature, apparent, humidity, precipitation, wind, code
GOLDEN = [
    ("A", "2024-01-10T00:00", "30.0", "33.0", "60", "0.0", "10.0", "0"),
    ("A", "2024-01-10T01:00", "31.0", "41.0", "65", "1.5", "20.0", "61"),
    ("A", "2024-01-10T01:00", "31.0", "41.0", "65", "1.5", "20.0", "61"),
    ("A", "2024-01-02T00:00", "20.0", "19.5", "50", None, "0.5", "0"),
    ("B", "2024-01-03T00:00", "8.0", "5.0", "80", "0.2", "89.0", "56"),
    ("B", "2024-01-03T01:00", None, None, None, "0.0", None, None),
    ("B", "not-a-time", "25.0", "25.0", "50", "0.0", "5.0", "0"),
]


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([("A", date(2024, 1, 1), v) for v in (0.125, 0.12, 0.13, 0.125)], "city string, date date, temperature_c double")
    from meteoflow.functions.rounding import exact_count, exact_sum, rounded_mean
    from pyspark.sql import functions as F

    agg = df.groupBy("city").agg(exact_sum(F.col("temperature_c")).alias("s"), exact_count(F.col("temperature_c")).alias("n"))
    assert agg.select(rounded_mean("s", "n", 2).alias("m")).first().m == 0.13  # 0.125 exactly
    neg = spark.createDataFrame([(-0.125,)], "x double").agg(exact_sum(F.col("x")).alias("s"), exact_count(F.col("x")).alias("n"))
    assert neg.select(rounded_mean("s", "n", 2).alias("m")).first().m == -0.13
