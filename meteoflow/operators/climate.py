"""Climate by city, country and month, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.rounding import exact_count, exact_sum, micro, rounded, rounded_mean, rounded_pct
from meteoflow.operators.dedup import latest_observations
from meteoflow.schemas import PLACE

# What each level groups by.
LEVELS = {
    "city_month": ["country", "city", "month"],
    "city": ["country", "city"],
    "country_month": ["country", "month"],
    "country": ["country"],
    "month": ["month"],
    "all": [],
}


def climate_rollup(observations: DataFrame) -> DataFrame:
    """Places, hours, temperatures and share of rainy hours for each of LEVELS, named in `level`.

    Over the newest row of each place and hour. Columns that a level doesn't group by are
    null; a null country is a group of its own. Hours are first summed up for each place
    and month, so that all levels come from one small table, and from exact sums.
    """
    months = latest_observations(observations).withColumn("month", F.trunc("date", "month")).groupBy("country", "month", *PLACE)
    temperature = F.col("temperature_c")
    months = months.agg(
        F.count(F.lit(1)).alias("hours"), exact_sum(temperature).alias("sum"), exact_count(temperature).alias("n"),
        F.min(micro(temperature)).alias("least"), F.max(micro(temperature)).alias("most"), F.count_if("is_rainy_hour").alias("rainy"),
    )
    keys = ["country", "city", "month"]
    bits = lambda by: sum(4 >> k for k, key in enumerate(keys) if key not in by)  # as grouping_id gives them
    total = months.withColumn("place", F.struct(*PLACE)).groupingSets([[F.col(c) for c in by] for by in LEVELS.values()], *keys)
    total = total.agg(
        F.grouping_id().alias("id"), F.count_distinct("place").alias("places"), F.sum("hours").alias("hours"),
        F.sum("sum").alias("sum"), F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), F.sum("rainy").alias("rainy"),
    )
    level = F.coalesce(*(F.when(F.col("id") == bits(by), name) for name, by in LEVELS.items()))
    return total.where("hours > 0").select(
        level.alias("level"), *keys, "places", "hours", rounded_mean("sum", "n", 2).alias("avg_temp_c"),
        rounded(F.col("least"), 2).alias("min_temp_c"), rounded(F.col("most"), 2).alias("max_temp_c"), rounded_pct("rainy", "hours").alias("rainy_hour_pct"),
    )
