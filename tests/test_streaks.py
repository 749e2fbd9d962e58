"""Consecutive-hour streaks on small hourly series built here."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from meteoflow.operators.reports import heat_streaks, rainy_streaks
from meteoflow.schemas import OBSERVATIONS

T0 = datetime(2026, 3, 1)
LOAD = datetime(2026, 3, 5, tzinfo=timezone.utc)


def series(spark, place, flags, apparent=None):
    """One stored row per hour from T0 for `place`; flags[i] is the rain flag of hour i (None: no row)."""
    rows = []
    for i, rainy in enumerate(flags):
        if rainy is None:
            continue
        ts = T0 + timedelta(hours=i)
        a = apparent[i] if apparent else 20.0
        rows.append((place, "X", 1.0, 2.0, ts, ts.date(), ts.hour, 20.0, a, None if a is None else a - 20.0, 50.0,
                     1.0 if rainy else 0.0, 5.0, 0, "Clear sky", "comfortable", "light breeze", rainy, LOAD))
    return spark.createDataFrame(rows, OBSERVATIONS)


def result(df):
    return {r.city: (r[3], r.streak_start) for r in df.collect()}


def test_rain_runs_break_at_gaps_and_dry_hours(spark):
    obs = (
        series(spark, "gap", [True, True, None, True, True, True])            # missing hour 2 ends the first run
        .unionByName(series(spark, "dry", [True, False, True, True, False]))  # a dry hour ends a run
        .unionByName(series(spark, "tie", [True, True, False, True, True]))   # equal runs: the earliest wins
        .unionByName(series(spark, "none", [False, False]))
    )
    got = result(rainy_streaks(obs))
    assert got == {
        "gap": (3, T0 + timedelta(hours=3)),
        "dry": (2, T0 + timedelta(hours=2)),
        "tie": (2, T0),
        "none": (0, None),
    }


def test_reloaded_hours_count_once(spark):
    first = series(spark, "p", [True, True, True])
    newer = first.withColumn("ingested_at", F.lit(datetime(2026, 3, 6, tzinfo=timezone.utc))).withColumn(
        "is_rainy_hour", F.col("timestamp") != F.lit(T0 + timedelta(hours=1))
    )
    assert result(rainy_streaks(first.unionByName(newer))) == {"p": (1, T0)}


def test_heat_streak_threshold_and_missing_readings(spark):
    obs = series(spark, "hot", [False] * 6, apparent=[33.0, 32.0, 31.9, 40.0, None, 35.0])
    assert result(heat_streaks(obs)) == {"hot": (2, T0)}


def test_half_hours_do_not_lengthen_a_run(spark):
    rows = series(spark, "half", [True, None, True]).collect()
    half = rows[0].asDict() | {"timestamp": T0 + timedelta(minutes=30)}
    obs = spark.createDataFrame([*rows, tuple(half.values())], OBSERVATIONS)
    assert result(rainy_streaks(obs)) == {"half": (1, T0)}
