"""Temperature percentiles of any span of dates from small stored summaries.

Each city and date has one summary: the number of its readings and a quantile sketch of
them. A new load merges its own sketches into those of the months it touches, and a span
is answered by merging summaries, so neither ever reads the observations stored before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.schemas import TEMPERATURE_SUMMARIES
from meteoflow.sinks.versions import changed_partitions, read_current, replace_table, table_exists
from meteoflow.sinks.work import stage

SKETCH_SIZE = 1_600  # values a sketch keeps at its top level; ranks are off by about 0.3 % of the readings at most
SHARES = {"p10_temp_c": 0.1, "p50_temp_c": 0.5, "p90_temp_c": 0.9}


def temperature_summaries(observations: DataFrame) -> DataFrame:
    """One summary per city and date; every row counts, nulls and NaN are no readings."""
    reading = F.when(~F.isnan("temperature_c"), F.col("temperature_c"))
    days = observations.groupBy("city", "date").agg(
        F.count(reading).alias("readings"), F.kll_sketch_agg_double(reading, SKETCH_SIZE).alias("sketch")
    )
    return days.select("city", "date", F.trunc("date", "month").alias("month"), "readings", _unless_empty().alias("sketch"))


def _unless_empty():
    return F.when(F.col("readings") > 0, F.col("sketch"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    sums = summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    return sums.withColumn("sketch", _unless_empty())


def add_to_summaries(spark: SparkSession, path: str, load: DataFrame) -> None:
    """Merge a load's rows into the summaries at `path`, rewriting only the months it has rows in.

    Readers see the summaries before or after the load. Adding a load twice counts its
    rows twice, as appending it twice to the observations does.
    """
    new = stage(temperature_summaries(load), "summaries")

    def with_load() -> DataFrame:
        if not table_exists(spark, path):
            return new
        stored = changed_partitions(read_current(spark, path, TEMPERATURE_SUMMARIES), new, "month")
        return _merged(stored.unionByName(new), "city", "date", "month").select(*TEMPERATURE_SUMMARIES.fieldNames())

    replace_table(spark, path, with_load, partition_by="month", only_written_partitions=True)


def percentile_history(summaries: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Per city and month, the readings within the span and their 10th, 50th and 90th percentile.

    `readings` is exact. A percentile is a value whose rank is off by less than 1 % of the
    readings; all three are null without readings. Months without rows in the span are left out.
    """
    if first:
        summaries = summaries.where((F.col("date") >= F.lit(first)) & (F.col("month") >= F.trunc(F.lit(first), "month")))
    if last:
        summaries = summaries.where((F.col("date") <= F.lit(last)) & (F.col("month") <= F.lit(last)))
    months = _merged(summaries, "city", "month")
    values = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(share)) for name, share in SHARES.items()}
    return months.select("city", "month", "readings", *[value.alias(name) for name, value in values.items()])
