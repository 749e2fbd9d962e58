"""Structured Streaming jobs.

Loads append through the Parquet file sink, whose commit log makes every
micro-batch's files visible exactly once, also after a restart from the same
checkpoint. Maintained tables (daily digest, duplicate counts, newest row per place
and hour) keep their per-key state in the state store and upsert each micro-batch's
changed keys through a KeyedBatchSink. None of them drops rows for lateness: the
state is keyed by group, and is bounded by the number of groups, not by rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions.labels import heat_index_category
from meteoflow.functions.ordering import first_per_key, newest_first
from meteoflow.operators.dedup import TIE_COLUMNS, dealt
from meteoflow.operators.forecast import flatten_bodies
from meteoflow.operators.geocoding import located_responses
from meteoflow.operators.reports import digest_all_days
from meteoflow.operators.transform import enrich, with_parsed_timestamp
from meteoflow.schemas import (
    FORECAST_RESPONSES,
    GEOCODE_RESPONSES,
    OBSERVATIONS,
    PLACE,
    PLACE_HOUR,
    RAIN_HOURS,
    RAW_COLUMNS,
    RAW_HOURLY,
)
from meteoflow.sinks.tables import conform_observations
from meteoflow.streaming.silence import silence_changes
from meteoflow.streaming.sources import KeyedBatchSink, read_landed_stream
from meteoflow.vocab import DEFAULT_DAYS


def _non_dry_runs(run_specs: DataFrame) -> DataFrame:
    return run_specs.where(~F.col("dry_run")).select("run_id", "started_at")


def forecast_stream_rows(
    responses: DataFrame, resolved: DataFrame, run_specs: DataFrame, copies_within: str | None = None
) -> DataFrame:
    """Stored rows from a stream of landed forecast responses.

    Copies of a response are dropped across micro-batches by keeping the seen
    response ids in the state store; the bodies are then flattened against the static
    resolved places and stamped with their run's started_at. The id state grows with
    the number of responses. When the landing system guarantees that copies land
    within a bounded delay of each other, `copies_within` (e.g. "2 hours") lets the
    state expire behind a watermark on requested_at; a response requested before the
    watermark is then dropped as late, so only use it with such a guarantee.
    """
    calls = responses.select("response_id", "run_id", "position", "requested_at", "status", "body")
    if copies_within:
        distinct = calls.withWatermark("requested_at", copies_within).dropDuplicatesWithinWatermark(["response_id"])
    else:
        distinct = calls.dropDuplicates(["response_id"])
    ok = distinct.where((F.col("status") == 200) & F.col("body").isNotNull())
    flat = flatten_bodies(ok, resolved)
    tagged = flat.join(_non_dry_runs(run_specs), "run_id")
    parsed = with_parsed_timestamp(tagged).where(F.col("_ts").isNotNull())
    return conform_observations(enrich(parsed, F.col("started_at")))


def start_forecast_load(
    spark: SparkSession,
    forecast_path: str,
    resolved: DataFrame,
    run_specs: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    copies_within: str | None = None,
) -> StreamingQuery:
    """Continuously flatten, clean and append landed forecast bodies to the stored table."""
    stream = read_landed_stream(spark, forecast_path, FORECAST_RESPONSES, max_files_per_trigger)
    rows = forecast_stream_rows(stream, resolved, run_specs, copies_within)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def start_raw_transform(
    spark: SparkSession,
    raw_path: str,
    run_specs: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Continuously clean landed raw records of non-dry runs into the stored table.

    Records with an unparseable timestamp go to the quarantine table instead. The two
    outputs are two queries over the same landing folder, each with its own commit
    log under `checkpoint`, so each is exactly-once on its own.
    """
    runs = _non_dry_runs(run_specs)

    def tagged():
        stream = read_landed_stream(spark, raw_path, RAW_HOURLY, max_files_per_trigger)
        return with_parsed_timestamp(stream.join(runs, "run_id"))

    clean = conform_observations(enrich(tagged().where(F.col("_ts").isNotNull()), F.col("started_at")))
    bad = tagged().where(F.col("_ts").isNull()).select(*RAW_COLUMNS)

    def start(df: DataFrame, path: str, name: str, partition: list[str]) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(path)

    return start(clean, table_path, "clean", ["date"]), start(bad, quarantine_path, "quarantine", [])


def _start_keyed(df: DataFrame, keys: list[str], table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(KeyedBatchSink(table_path, keys))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_daily_summary(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the daily digest per (city, date) current; late rows update their group."""
    stream = read_landed_stream(spark, observations_path, OBSERVATIONS, max_files_per_trigger)
    return _start_keyed(digest_all_days(stream), ["city", "date"], table_path, checkpoint, available_now)


def start_duplicate_counts(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the row count of every (city, timestamp) current."""
    stream = read_landed_stream(spark, observations_path, OBSERVATIONS, max_files_per_trigger)
    counts = stream.groupBy("city", "timestamp").agg(F.count(F.lit(1)).alias("row_count"))
    return _start_keyed(counts, ["city", "timestamp"], table_path, checkpoint, available_now)


def start_heat_alerts(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise one alert per place and day with a dangerously hot hour, and keep its hours and peak current.

    The readings count, not the stored labels. The state of an alert holds the day's
    distinct hot hours, so repeated rows change nothing.
    """
    stream = read_landed_stream(spark, observations_path, OBSERVATIONS, max_files_per_trigger)
    apparent = F.col("apparent_temperature_c")
    hot = stream.where(heat_index_category(apparent).isin("danger", "extreme danger"))
    alerts = hot.groupBy(*PLACE, "date").agg(
        F.min("timestamp").alias("first_hour"), F.size(F.collect_set("timestamp")).cast("bigint").alias("danger_hours"),
        F.max(apparent).alias("peak_apparent_c"),
    )
    return _start_keyed(alerts, [*PLACE, "date"], table_path, checkpoint, available_now)


def start_latest_observations(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the newest row per place and hour; an older row never replaces a newer one.

    Rows are dealt by place and hour before they are sorted, so that no task sorts a whole large file.
    """
    stream = read_landed_stream(spark, observations_path, OBSERVATIONS, max_files_per_trigger)
    order = [newest_first(F.col("ingested_at")), *TIE_COLUMNS]
    latest = first_per_key(dealt(stream, PLACE_HOUR), PLACE_HOUR, order)
    return _start_keyed(latest, PLACE_HOUR, table_path, checkpoint, available_now)


def start_rain_hours(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the rain of every place and hour current, as its newest row has it.

    `rain_spells` joins the hours to spells when the table is read. A late hour can so
    join two spells, and a newer row can shorten, split or remove one.
    """
    stream = read_landed_stream(spark, observations_path, OBSERVATIONS, max_files_per_trigger)
    order = [newest_first(F.col("ingested_at")), *TIE_COLUMNS]
    latest = first_per_key(dealt(stream, PLACE_HOUR), PLACE_HOUR, order)
    return _start_keyed(latest.select(*RAIN_HOURS.fieldNames()), PLACE_HOUR, table_path, checkpoint, available_now)


def start_silence_alerts(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_silence: timedelta = timedelta(days=DEFAULT_DAYS),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise one alert per place that brings no new hour for `max_silence`, and end it when the place returns."""
    stream = read_landed_stream(spark, observations_path, OBSERVATIONS, max_files_per_trigger)
    return _start_keyed(silence_changes(stream, max_silence), [*PLACE, "silent_since"], table_path, checkpoint, available_now)


def joined_loads(geocode_responses: DataFrame, forecast_responses: DataFrame) -> DataFrame:
    """One row per planned entry with its place and its forecast, whichever has landed.

    Both kinds of responses go through one aggregation by entry in place of a join: its
    state is one row for each entry, needs no bound on how far apart the two land, and
    copies of a response change nothing. The response with the largest id counts.
    """
    located = located_responses(geocode_responses, keep=("requested_at",))
    body = T.StructType([T.StructField("hourly", T.StructType([T.StructField("time", T.ArrayType(T.StringType()))]))])
    times = F.size(F.from_json("body", body)["hourly"]["time"])
    hours = F.when((F.col("status") == 200) & (times > 0), times).otherwise(0)
    entry = ["run_id", "position"]
    both = located.select(*entry, F.struct("response_id", "city", "latitude", "longitude", "requested_at").alias("place")).unionByName(
        forecast_responses.select(*entry, F.struct("response_id", "requested_at", "status", hours.alias("hours")).alias("forecast")),
        allowMissingColumns=True,
    )
    latest = both.groupBy(*entry).agg(F.max("place").alias("place"), F.max("forecast").alias("forecast"))
    return latest.select(
        *entry, "place.city", "place.latitude", "place.longitude", F.col("place.requested_at").alias("geocoded_at"),
        F.col("forecast.requested_at").alias("forecast_at"), F.col("forecast.status").alias("forecast_status"),
        F.coalesce("forecast.hours", F.lit(0)).alias("hours"),
    )


def start_joined_loads(
    spark: SparkSession,
    geocode_path: str,
    forecast_path: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep current which planned entries have their place and their forecast while both kinds of responses land."""
    places = read_landed_stream(spark, geocode_path, GEOCODE_RESPONSES, max_files_per_trigger)
    forecasts = read_landed_stream(spark, forecast_path, FORECAST_RESPONSES, max_files_per_trigger)
    return _start_keyed(joined_loads(places, forecasts), ["run_id", "position"], table_path, checkpoint, available_now)
