"""Heat streaks over a season, how they overlap, and the wettest day of each place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.ordering import first_per_key
from meteoflow.functions.parse import MICROS_PER_HOUR, ntz_epoch_micros
from meteoflow.functions.rounding import exact_sum, micro, rounded
from meteoflow.operators.dedup import PARTS, dealt_by_city, latest_observations
from meteoflow.operators.reports import HEAT_STREAK_THRESHOLD
from meteoflow.schemas import PLACE
from meteoflow.sinks.work import stage

STREAK = [*PLACE, "streak_start", "streak_end"]
DAY = 24 * MICROS_PER_HOUR
BLOCK_DAYS = 30  # time that a task looks at together


def _heat_streaks(observations: DataFrame) -> DataFrame:
    """Every heat streak, with the country stored for its first hour."""
    apparent = F.col("apparent_temperature_c")
    hot = latest_observations(observations, ["country", "apparent_temperature_c"]).where((apparent >= HEAT_STREAK_THRESHOLD) & ~F.isnan(apparent))
    order = Window.partitionBy(*PLACE).orderBy("timestamp")
    at = ntz_epoch_micros(F.col("timestamp"))
    # Hours that follow each other keep the same distance to their number.
    streaks = dealt_by_city(hot).withColumn("streak", at - F.row_number().over(order) * F.lit(MICROS_PER_HOUR)).groupBy(*PLACE, "streak")
    return streaks.agg(
        F.min("timestamp").alias("streak_start"), F.max("timestamp").alias("streak_end"), F.count(F.lit(1)).alias("hours"),
        F.max(apparent).alias("peak_apparent_c"), F.min_by("timestamp", F.struct(-apparent, "timestamp")).alias("peak_at"),
        F.min_by("country", "timestamp").alias("country"),
    )


def heat_streak_history(observations: DataFrame) -> DataFrame:
    """Every run of consecutive hours at 'extreme caution' or above, with its length and peak.

    Over the newest row of each place and hour; a missing hour or reading ends a streak.
    A task sorts the hot hours of a place, whose number is bounded by the time covered.
    """
    return _heat_streaks(observations).select(*STREAK, "hours", "peak_apparent_c", "peak_at")


def heat_wave_overlaps(observations: DataFrame) -> DataFrame:
    """For each heat streak, how many others in its country share at least one hour with it.

    No pairs are formed: the others are those that began by the streak's end, less those
    that had ended before its start. Both follow from the starts and ends of each hour,
    summed up over a country's hours. Streaks without a known country have a null count.
    """
    streaks = stage(_heat_streaks(observations).select(*PLACE, "country", "streak_start", "streak_end"), "streaks")
    known = streaks.where("country <> 'unknown'")
    turns = known.select("country", F.explode(F.array(
        F.struct(F.col("streak_start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("streak_end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("turn"))
    hours = turns.groupBy("country", "turn.at").agg(F.sum("turn.starts").alias("starts"), F.sum("turn.ends").alias("ends"))
    upto = Window.partitionBy("country").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = stage(hours.select("country", "at", F.sum("starts").over(upto).alias("begun"), (F.sum("ends").over(upto) - F.col("ends")).alias("over")), "hours")
    begun = hours.select("country", F.col("at").alias("streak_end"), "begun")
    over = hours.select("country", F.col("at").alias("streak_start"), "over")
    counted = streaks.join(begun, ["country", "streak_end"], "left").join(over, ["country", "streak_start"], "left")
    return counted.select(*PLACE, "country", "streak_start", "streak_end", (F.col("begun") - F.col("over") - 1).alias("overlapping"))


def rain_spells(hours: DataFrame, max_break: str = "6 hours") -> DataFrame:
    """Rain spells of each place with their totals, from one row per place and hour.

    Rainy hours at most `max_break` apart belong to one spell, whatever lies between. An
    hour is rainy if its precipitation is above 0; null and NaN are not.
    """
    rain = F.col("precipitation")
    rainy = hours.where((rain > 0) & ~F.isnan(rain))
    spells = rainy.groupBy(*PLACE, F.session_window("timestamp", max_break)).agg(
        F.min("timestamp").alias("spell_start"), F.max("timestamp").alias("spell_end"),
        F.count(F.lit(1)).alias("rainy_hours"), rounded(exact_sum(rain), 2).alias("rain_mm"),
    )
    return spells.drop("session_window")


def wettest_day_window(observations: DataFrame) -> DataFrame:
    """For each place, the 24 hours from a rainy hour on that brought the most rain, the earliest of equal ones.

    Over the newest row of each place and hour; missing hours add nothing. Places without
    rain have a null start. The hours of a place are dealt into blocks of BLOCK_DAYS days,
    each with the first day of the next, so that a long series is spread over tasks.
    """
    rain = F.coalesce(micro(F.col("precipitation")), F.lit(0).cast("decimal(18,6)"))
    hours = latest_observations(observations, ["precipitation"]).select(*PLACE, "timestamp", ntz_epoch_micros(F.col("timestamp")).alias("at"), rain.alias("rain"))
    block = lambda at: F.floor(at / F.lit(BLOCK_DAYS * DAY))
    dealt = hours.withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("at")), block(F.col("at") - DAY + 1))))).repartition(PARTS, "city", "block")
    day = Window.partitionBy(*PLACE, "block").orderBy("at").rangeBetween(0, DAY - 1)
    sums = dealt.withColumns({"total": F.sum("rain").over(day), "hours_stored": F.count(F.lit(1)).over(day)})
    starts = sums.where(F.col("block") == block(F.col("at"))).select(
        *PLACE, *(F.when(F.col("rain") > 0, F.col(c)).alias(c) for c in ("timestamp", "total", "hours_stored"))
    )
    best = first_per_key(starts, PLACE, [-F.coalesce("total", F.lit(0)), "timestamp"])
    return best.select(
        *PLACE, F.col("timestamp").alias("window_start"), F.coalesce(rounded(F.col("total"), 2), F.lit(0.0)).alias("rain_mm"),
        F.coalesce("hours_stored", F.lit(0)).cast("bigint").alias("hours_stored"),
    )
