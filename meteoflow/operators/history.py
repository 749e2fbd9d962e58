"""What the stored table said at an earlier instant, and how a replay would change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators.dedup import dealt_by_day, up_to
from meteoflow.operators.transform import with_parsed_timestamp
from meteoflow.schemas import OBSERVATION_COLUMNS, PLACE, PLACE_HOUR

READINGS = ["temperature_c", "apparent_temperature_c", "relative_humidity_pct", "precipitation", "windspeed_kmh"]


def readings_as_known(run_specs: DataFrame, records: DataFrame, observations: DataFrame) -> DataFrame:
    """For every place and hour that a run fetched, the newest row the table held when the run began.

    One row per run, place and hour, with nulls where nothing was stored by then. Runs and
    stored rows of a place and hour are sorted into one sequence of instants, in which
    each run sees the last stored row before it; rows of one instant follow the rule of
    `latest_observations`. A place with very many rows is dealt over tasks by its days.
    """
    fetched = with_parsed_timestamp(records).where("_ts IS NOT NULL").select("run_id", *PLACE, F.col("_ts").alias("timestamp")).distinct()
    runs = fetched.join(run_specs.select("run_id", "started_at"), "run_id")
    ties = up_to(READINGS)
    stored = observations.where("ingested_at IS NOT NULL").select(*PLACE_HOUR, F.col("ingested_at").alias("at"), F.lit(0).alias("asks"), *ties)
    asked = runs.select(*PLACE_HOUR, F.col("started_at").alias("at"), F.lit(1).alias("asks"), "run_id")
    order = ["at", "asks", *(F.col(c).desc_nulls_last() for c in ties)]
    upto = Window.partitionBy(*PLACE_HOUR, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("asks") == 0, F.struct(F.col("at").alias("known_since"), *READINGS))
    both = stored.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("timestamp")).repartition("city", "day")
    both = both.withColumn("last", F.last(known, ignorenulls=True).over(upto))
    return both.where("asks = 1").select("run_id", *PLACE_HOUR, "last.*")


def replay_difference(observations: DataFrame, replayed: DataFrame) -> DataFrame:
    """Rows that the stored table and a replay hold a different number of times, with both numbers.

    Rows are the same if all stored columns are, null and NaN included. Both sides are
    shuffled once, by city and day.
    """
    side = lambda df, stored: df.select(*OBSERVATION_COLUMNS, F.lit(stored).alias("stored"))
    both = dealt_by_day(side(observations, True).unionAll(side(replayed, False)), [*OBSERVATION_COLUMNS, "stored"])
    copies = both.groupBy(*OBSERVATION_COLUMNS, "day").agg(F.count_if("stored").alias("stored_copies"), F.count_if(~F.col("stored")).alias("replayed_copies"))
    return copies.where("stored_copies <> replayed_copies").drop("day")
