"""Reports over the stored observations table.

Means and sums are exact at 6 decimals and rounded half away from zero (see
functions.rounding). Every report aggregates with map-side partial aggregation, so
the shuffle carries one partial row per group per input partition regardless of how
many rows a city holds. Final sorts run on the small aggregated result.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.ordering import first_per_key, largest_first
from meteoflow.functions.parse import MICROS_PER_HOUR, ntz_epoch_micros
from meteoflow.functions.rounding import exact_count, exact_sum, micro, rounded, rounded_mean, rounded_pct
from meteoflow.operators.dedup import dealt_by_city, latest_observations
from meteoflow.schemas import PLACE, PLACE_HOUR
from meteoflow.vocab import HEAT_INDEX_BANDS

RECENT_DAYS = 7


def _today_utc() -> date:
    return datetime.now(timezone.utc).date()


def _digest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Daily-digest measures per group of `keys`."""
    agg = df.groupBy(*keys).agg(
        exact_sum(F.col("temperature_c")).alias("_t_sum"),
        exact_count(F.col("temperature_c")).alias("_t_n"),
        F.min(micro(F.col("temperature_c"))).alias("_t_min"),
        F.max(micro(F.col("temperature_c"))).alias("_t_max"),
        exact_sum(F.col("apparent_temperature_c")).alias("_a_sum"),
        exact_count(F.col("apparent_temperature_c")).alias("_a_n"),
        exact_sum(F.col("relative_humidity_pct")).alias("_h_sum"),
        exact_count(F.col("relative_humidity_pct")).alias("_h_n"),
        exact_sum(F.col("precipitation")).alias("_p_sum"),
        F.count_if(F.col("is_rainy_hour")).alias("rainy_hours"),
        exact_sum(F.col("windspeed_kmh")).alias("_w_sum"),
        exact_count(F.col("windspeed_kmh")).alias("_w_n"),
    )
    return agg.select(
        *keys,
        rounded_mean("_t_sum", "_t_n", 2).alias("avg_temp_c"),
        rounded(F.col("_t_min"), 2).alias("min_temp_c"),
        rounded(F.col("_t_max"), 2).alias("max_temp_c"),
        rounded_mean("_a_sum", "_a_n", 2).alias("avg_feels_like_c"),
        rounded_mean("_h_sum", "_h_n", 1).alias("avg_humidity_pct"),
        rounded(F.col("_p_sum"), 2).alias("total_precipitation_mm"),
        F.col("rainy_hours").cast("bigint").alias("rainy_hours"),
        rounded_mean("_w_sum", "_w_n", 1).alias("avg_windspeed_kmh"),
    )


def digest_all_days(observations: DataFrame) -> DataFrame:
    """The daily digest per (city, date) over every stored row, unordered."""
    return _digest(observations, ["city", "date"])


def daily_summary(observations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Daily digest per (city, date) for dates from as_of - 7 days on (as_of: today in UTC).

    On a table partitioned by date the window becomes a partition filter.
    """
    as_of = as_of or _today_utc()
    recent = observations.where(F.col("date") >= F.date_sub(F.lit(as_of), RECENT_DAYS))
    return _digest(recent, ["city", "date"]).orderBy(F.desc("date"), "city")


def daily_summary_latest(observations: DataFrame, as_of: date | None = None) -> DataFrame:
    """daily_summary over the newest row of each place and hour, so re-loaded hours count once.

    All rows of a place and hour carry the date of that hour, so the window is applied
    before the dedup and becomes a partition filter on a table partitioned by date.
    """
    recent = observations.where(F.col("date") >= F.date_sub(F.lit(as_of or _today_utc()), RECENT_DAYS))
    return _digest(latest_observations(recent), ["city", "date"]).orderBy(F.desc("date"), "city")


HOTTEST_TIES = ["timestamp", "temperature_c", "feels_like_delta", "heat_index_category", "relative_humidity_pct"]
HOTTEST_COLUMNS = [
    "city", "timestamp", "temperature_c", "apparent_temperature_c", "feels_like_delta",
    "heat_index_category", "relative_humidity_pct",
]


def hottest_hours(observations: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the highest apparent temperature (nulls last), ties by the other columns.

    Planned as a top-k: each partition keeps its n best rows and only those are merged.
    """
    order = [F.desc_nulls_last("apparent_temperature_c"), F.asc_nulls_first("city")] + [
        F.asc_nulls_first(c) for c in HOTTEST_TIES
    ]
    return observations.select(*HOTTEST_COLUMNS).orderBy(*order).limit(n)


def hottest_hours_per_city(observations: DataFrame, n: int = 3) -> DataFrame:
    """Per city, its n rows with the highest apparent temperature, ranked 1..n.

    The rank filter becomes a partial window group limit before the shuffle, so at
    most n rows per city leave each partition.
    """
    order = [F.desc_nulls_last("apparent_temperature_c")] + [F.asc_nulls_first(c) for c in HOTTEST_TIES]
    ranked = observations.select(*HOTTEST_COLUMNS).withColumn(
        "rank", F.row_number().over(Window.partitionBy("city").orderBy(*order))
    )
    return ranked.where(F.col("rank") <= n).select(
        "city", F.col("rank").cast("int").alias("rank"), *HOTTEST_COLUMNS[1:]
    )


def share_of_city(observations: DataFrame, category: str, count_name: str, pct_name: str) -> DataFrame:
    """Rows per (city, category) and their percentage of the city's rows, 1 decimal."""
    counts = observations.groupBy("city", category).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy("city"))
    shares = counts.withColumn("_city_rows", total)
    return shares.select(
        "city", category, count_name, rounded_pct(count_name, "_city_rows").alias(pct_name)
    ).orderBy("city", F.desc(count_name), category)


def heat_distribution(observations: DataFrame) -> DataFrame:
    """Share of each city's hours in each stored comfort category."""
    return share_of_city(observations, "heat_index_category", "hour_count", "pct_of_hours")


def wind_distribution(observations: DataFrame) -> DataFrame:
    """Share of each city's hours in each stored wind category."""
    return share_of_city(observations, "wind_category", "hour_count", "pct_of_hours")


def condition_frequency(observations: DataFrame) -> DataFrame:
    """Hours and share of every stored weather label per city."""
    return share_of_city(observations, "weather_description", "hours", "pct")


def hourly_profile(observations: DataFrame) -> DataFrame:
    """Mean temperature, humidity and wind per city and hour of day."""
    agg = observations.groupBy("city", "hour_of_day").agg(
        exact_sum(F.col("temperature_c")).alias("_t_sum"),
        exact_count(F.col("temperature_c")).alias("_t_n"),
        exact_sum(F.col("relative_humidity_pct")).alias("_h_sum"),
        exact_count(F.col("relative_humidity_pct")).alias("_h_n"),
        exact_sum(F.col("windspeed_kmh")).alias("_w_sum"),
        exact_count(F.col("windspeed_kmh")).alias("_w_n"),
    )
    return agg.select(
        "city",
        "hour_of_day",
        rounded_mean("_t_sum", "_t_n", 2).alias("avg_temp_c"),
        rounded_mean("_h_sum", "_h_n", 1).alias("avg_humidity_pct"),
        rounded_mean("_w_sum", "_w_n", 1).alias("avg_windspeed_kmh"),
    ).orderBy("city", "hour_of_day")


def rainfall_ranking(observations: DataFrame) -> DataFrame:
    """Cities by total rainfall, with rainy-hour counts and shares; no limit."""
    agg = observations.groupBy("city").agg(
        exact_sum(F.col("precipitation")).alias("_p_sum"),
        F.count_if(F.col("is_rainy_hour")).alias("rainy_hours"),
        F.count(F.lit(1)).alias("total_hours"),
    )
    return agg.select(
        "city",
        rounded(F.col("_p_sum"), 2).alias("total_rain_mm"),
        F.col("rainy_hours").cast("bigint").alias("rainy_hours"),
        "total_hours",
        rounded_pct("rainy_hours", "total_hours").alias("rainy_hour_pct"),
    ).orderBy(F.desc("total_rain_mm"), "city")


def city_overview(observations: DataFrame) -> DataFrame:
    """One summary line per city: coverage, temperature, rain, and the dominant condition and comfort category.

    The table is scanned and shuffled once, aggregated to (city, condition, comfort)
    groups. Everything else runs on those few groups: two windows give each group the
    row count of its condition and of its comfort category within the city, and one
    per-city aggregation takes the totals and both modes (most rows first, ties to
    the smaller value).
    """
    groups = observations.groupBy("city", "weather_description", "heat_index_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        exact_sum(F.col("temperature_c")).alias("_t_sum"),
        exact_count(F.col("temperature_c")).alias("_t_n"),
        F.max(micro(F.col("apparent_temperature_c"))).alias("_a_max"),
        exact_sum(F.col("precipitation")).alias("_p_sum"),
        F.count_if(F.col("is_rainy_hour")).alias("_rainy"),
    )
    counted = groups.withColumn(
        "_n_condition", F.sum("_n").over(Window.partitionBy("city", "weather_description"))
    ).withColumn("_n_heat", F.sum("_n").over(Window.partitionBy("city", "heat_index_category")))
    totals = counted.groupBy("city").agg(
        F.sum("_n").alias("total_hours"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.sum("_t_sum").alias("_t_sum"),
        F.sum("_t_n").alias("_t_n"),
        F.max("_a_max").cast("double").alias("max_apparent_c"),
        F.sum("_p_sum").alias("_p_sum"),
        F.sum("_rainy").alias("_rainy"),
        F.min(F.struct(largest_first(F.col("_n_condition")), F.col("weather_description"))).alias("_top_condition"),
        F.min(F.struct(largest_first(F.col("_n_heat")), F.col("heat_index_category"))).alias("_top_heat"),
    )
    return totals.select(
        "city",
        F.col("total_hours").cast("bigint").alias("total_hours"),
        "first_date",
        "last_date",
        rounded_mean("_t_sum", "_t_n", 2).alias("avg_temp_c"),
        "max_apparent_c",
        rounded(F.col("_p_sum"), 2).alias("total_rain_mm"),
        rounded_pct("_rainy", "total_hours").alias("rainy_hour_pct"),
        F.col("_top_condition.weather_description").alias("top_condition"),
        F.col("_top_heat.heat_index_category").alias("top_heat_category"),
    )


def longest_streaks(latest: DataFrame, condition: Column, length_name: str) -> DataFrame:
    """Per place, the longest run of consecutive hours meeting `condition` (null counts as not met).

    A new run begins with each qualifying hour whose predecessor doesn't qualify or lies
    at any other distance than one hour; the running number of beginnings names the runs.
    Other hours fall in a null island of length 0, which keeps places without any run in
    the result (length 0, start null). Hours are dealt by city once, which the window and
    both aggregations reuse. `latest` must hold at most one row per place
    and hour, so a window partition is bounded by the covered time span.
    """
    met = F.coalesce(condition, F.lit(False))
    order = Window.partitionBy(*PLACE).orderBy("timestamp")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = latest.select(*PLACE, "timestamp", met.alias("_met"), ntz_epoch_micros(F.col("timestamp")).alias("_at"))
    hours = dealt_by_city(hours)
    follows = F.lag("_met").over(order) & (F.col("_at") - F.lag("_at").over(order) == MICROS_PER_HOUR)
    begun = hours.withColumn("_new", (F.col("_met") & ~F.coalesce(follows, F.lit(False))).cast("int"))
    islands = begun.withColumn("_island", F.when(F.col("_met"), F.sum("_new").over(upto)))
    streaks = islands.groupBy(*PLACE, "_island").agg(
        F.count_if("_met").alias(length_name),
        F.min(F.when(F.col("_met"), F.col("timestamp"))).alias("streak_start"),
    )
    best = first_per_key(streaks.drop("_island"), PLACE, [largest_first(F.col(length_name)), "streak_start"])
    return best.select(*PLACE, F.col(length_name).cast("bigint").alias(length_name), "streak_start")


def rainy_streaks(observations: DataFrame) -> DataFrame:
    """Per place, the longest run of consecutive rainy hours in the deduplicated series."""
    return longest_streaks(latest_observations(observations, ["is_rainy_hour"]), F.col("is_rainy_hour"), "longest_rain_hours")


# Lower bound (°C of apparent temperature) of the 'extreme caution' comfort band.
HEAT_STREAK_THRESHOLD = dict((label, bound) for bound, label in HEAT_INDEX_BANDS)["extreme caution"]


def heat_streaks(observations: DataFrame) -> DataFrame:
    """Per place, the longest run of consecutive hours with apparent temperature at 'extreme caution' or above.

    Over the newest row of each place and hour; a missing apparent temperature ends a
    run. Heat waves are planned around their length, which daily means hide.
    """
    hot = F.col("apparent_temperature_c") >= HEAT_STREAK_THRESHOLD
    return longest_streaks(latest_observations(observations, ["apparent_temperature_c"]), hot, "longest_heat_hours")


def monthly_summary(observations: DataFrame) -> DataFrame:
    """Per city and calendar month, over the newest row of each place and hour.

    hours, mean, least and greatest temperature (2 decimals), total rain (2 decimals)
    and the share of rainy hours (1 decimal); month is the month's first day. Like
    the daily digest it groups by city name, so places sharing a name are pooled.
    """
    latest = latest_observations(observations).withColumn("month", F.trunc("date", "month"))
    agg = latest.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_sum(F.col("temperature_c")).alias("_t_sum"),
        exact_count(F.col("temperature_c")).alias("_t_n"),
        F.min(micro(F.col("temperature_c"))).alias("_t_min"),
        F.max(micro(F.col("temperature_c"))).alias("_t_max"),
        exact_sum(F.col("precipitation")).alias("_p_sum"),
        F.count_if(F.col("is_rainy_hour")).alias("_rainy"),
    )
    return agg.select(
        "city",
        "month",
        "hours",
        rounded_mean("_t_sum", "_t_n", 2).alias("avg_temp_c"),
        rounded(F.col("_t_min"), 2).alias("min_temp_c"),
        rounded(F.col("_t_max"), 2).alias("max_temp_c"),
        rounded(F.col("_p_sum"), 2).alias("total_rain_mm"),
        rounded_pct("_rainy", "hours").alias("rainy_hour_pct"),
    ).orderBy("city", "month")


# Rank accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def temperature_percentiles(observations: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile temperature per city and hour of day."""
    agg = observations.groupBy("city", "hour_of_day").agg(
        F.percentile_approx("temperature_c", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p")
    )
    return agg.select(
        "city", "hour_of_day", F.col("_p")[0].alias("p50_temp_c"), F.col("_p")[1].alias("p90_temp_c")
    )
