"""The live load: call the services for what is missing, land the answers, and append new hours.

Places come from the location cache; only names that it lacks are geocoded. Forecasts
are requested from each place's last stored day on, and only hours later than those
stored are appended. Every answer, failures included, is landed before it is used,
because each action on the lazy fetch plan would call the services again.

Calling again with the same runs makes only the calls that have no landed answer and
appends only runs that the load log doesn't know as finished. Dry runs geocode every
entry and fetch their whole window, so that a preview shows what a first load would bring.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.ordering import first_per_key, largest_first
from meteoflow.operators.forecast import flatten_hourly, with_numbers_as_text
from meteoflow.operators.geocoding import geocode_locations, refresh_location_cache, resolved_entries
from meteoflow.operators.landing import drop_landed_copies
from meteoflow.operators.planning import forecast_requests, geocode_requests, hourly_request_params, incremental_plan, plan_requests
from meteoflow.operators.runs import load_watermarks
from meteoflow.operators.transform import transform_observations
from meteoflow.plans.load import LoadReport, append_runs, newer_rows, open_runs, refresh_cache, write_dry_run_previews
from meteoflow.schemas import FORECAST_RESPONSES, GEOCODE_RESPONSES, HOURLY_BODY, KNOWN_LOCATIONS, OBSERVATION_COLUMNS, RAW_HOURLY, RUN_SPECS
from meteoflow.sinks.files import exists
from meteoflow.sinks.versions import read_current, table_exists
from meteoflow.sinks.work import stage, work_dir
from meteoflow.sources.http import Transport, fetch_with_retry, urllib_transport
from meteoflow.sources.tables import read_stored_or_empty, table_path
from meteoflow.vocab import FORECAST_URL, GEOCODING_URL

ENTRY = ["run_id", "position"]
SPOT = ["city", "country", "latitude", "longitude"]


class NothingFetched(RuntimeError):
    """No run of the batch fetched a single record."""


def run_spec(
    spark: SparkSession,
    run_id: int,
    cities: str | None = None,
    days: int | None = None,
    as_of: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """A one-row run_specs table: cities as typed (comma-separated), look-back days, UTC date."""
    now = datetime.now(timezone.utc)
    return spark.createDataFrame([(run_id, cities, days, as_of or now.date(), dry_run, now)], RUN_SPECS)


def entry_places(plan: DataFrame, run_specs: DataFrame, known_locations: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """(run_id, position, city, country, latitude, longitude) of every plan entry whose place is known.

    A cached name gives its cached place. Another takes the answer to its own geocoding
    call, and that of the first entry answered serves all later runs (in order of
    started_at, then run_id).
    """
    cache = refresh_location_cache(known_locations, geocode_responses.limit(0))
    entries = plan.where(F.col("city") != "").select(*ENTRY, F.col("city").alias("query"))
    cached = entries.join(cache, "query").select(*ENTRY, *SPOT)
    new = entries.join(cache, "query", "left_anti").join(run_specs.select("run_id", "started_at"), "run_id")
    answers = resolved_entries(geocode_locations(geocode_responses)).select(*ENTRY, F.struct(*SPOT).alias("own"))
    asked = new.join(answers, ENTRY, "left")
    first = first_per_key(asked.where("own IS NOT NULL"), ["query"], ["started_at", *ENTRY]).select(
        "query", F.struct("started_at", "run_id").alias("since"), F.col("own").alias("joined")
    )
    place = F.when(F.struct("started_at", "run_id") > F.col("since"), F.col("joined")).otherwise(F.col("own"))
    found = asked.join(first, "query").withColumn("place", place).where("place IS NOT NULL")
    return cached.unionByName(found.select(*ENTRY, "place.*"))


def live_records(plan: DataFrame, places: DataFrame, forecast_responses: DataFrame) -> DataFrame:
    """Raw hourly records of each plan entry's newest usable forecast answer, with the entry's window."""
    flat = stage(flatten_hourly(forecast_responses, places), "fetched")
    newest = flat.groupBy(*ENTRY).agg(F.max("response_id").alias("response_id"))
    return flat.join(newest, [*ENTRY, "response_id"]).join(plan.select(*ENTRY, "start_date", "end_date"), ENTRY)


def live_rows(records: DataFrame, run_specs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """(run_id and the stored columns) to append: hours within their entry's window and later than all their place had before the run."""
    dated = records.join(run_specs.select("run_id", "started_at"), "run_id")
    rows = transform_observations(dated, F.col("started_at"), keep=("run_id", "start_date", "end_date"))
    rows = rows.where(F.col("date").between(F.col("start_date"), F.col("end_date"))).select("run_id", *OBSERVATION_COLUMNS)
    return newer_rows(rows, run_specs, watermarks)


def landed_answers(geocode_responses: DataFrame, forecast_responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A `fetch` for `run_live` that repeats landed answers instead of calling the services.

    A call gets the newest answer landed for its plan entry that gave a place or hours, or
    else the newest failure. A call never landed fails without a status.
    """
    answer = ["requested_at", "status", "attempts", "body", "error"]
    located = geocode_locations(geocode_responses).select("response_id", F.lit(True).alias("gave"))
    hours = F.from_json(with_numbers_as_text(F.col("body")), HOURLY_BODY)["hourly"]["time"]

    def newest(responses: DataFrame, url: str) -> DataFrame:
        order = [F.when(F.col("gave"), 0).otherwise(1), largest_first(F.col("response_id"))]
        return first_per_key(responses.select(*ENTRY, "response_id", "gave", *answer), ENTRY, order).select(F.lit(url).alias("url"), *ENTRY, *answer)

    places = drop_landed_copies(geocode_responses).join(located, "response_id", "left")
    forecasts = drop_landed_copies(forecast_responses).withColumn("gave", (F.col("status") == 200) & (F.size(hours) > 0))
    landed = newest(places, GEOCODING_URL).unionByName(newest(forecasts, FORECAST_URL))
    return lambda calls: calls.join(landed, ["url", *ENTRY], "left")


def _land(df: DataFrame, root: str, name: str, schema: T.StructType) -> None:
    df.select(*schema.fieldNames()).write.mode("append").parquet(table_path(root, name))


def _landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_current(spark, path, schema) if table_exists(spark, path) else spark.createDataFrame([], schema)


def _response_id(*cols: str) -> F.Column:
    return F.abs(F.xxhash64(*cols))


def run_live(
    spark: SparkSession,
    run_specs: DataFrame,
    landing_root: str,
    observations_path: str,
    log_path: str,
    *,
    preview_root: str | None = None,
    transport: Transport = urllib_transport,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
    partitions: int | None = None,
    sleep=time.sleep,
) -> LoadReport:
    """Fetch, land and load the given runs; dry runs go to CSV previews under preview_root.

    The location cache is the table known_locations below `landing_root`. Runs whose
    calls gave no record are marked failed; if no run of the call got any, it raises
    NothingFetched. `fetch` answers a table of calls in place of `fetch_with_retry` over
    `transport`.
    """
    work_dir(spark)  # readies checkpoints
    landed = lambda name, schema: _landed(spark, table_path(landing_root, name), schema)
    fetch = fetch or (lambda calls: fetch_with_retry(calls, transport, partitions=partitions, sleep=sleep))
    cache_path = table_path(landing_root, "known_locations")
    run_specs = stage(run_specs.select(*RUN_SPECS.fieldNames()), "runs")
    _land(run_specs.join(landed("run_specs", RUN_SPECS), "run_id", "left_anti"), landing_root, "run_specs", RUN_SPECS)
    log, open_specs = open_runs(spark, run_specs, observations_path, log_path)
    open_specs = stage(open_specs.unionByName(run_specs.where("dry_run")), "open")
    dry = open_specs.where("dry_run").select("run_id")
    plan = plan_requests(open_specs)

    cache = stage(landed("known_locations", KNOWN_LOCATIONS), "cache")
    known = refresh_location_cache(cache, landed("geocode_responses", GEOCODE_RESPONSES).limit(0)).select(F.col("query").alias("city"))
    shown, real = plan.join(dry, "run_id", "left_semi"), plan.join(dry, "run_id", "left_anti")
    unknown = shown.unionByName(real.join(known, "city", "left_anti"))
    unknown = unknown.where(F.col("city") != "").join(landed("geocode_responses", GEOCODE_RESPONSES), ENTRY, "left_anti")
    _land(
        fetch(geocode_requests(unknown)).select(
            _response_id(*ENTRY, "requested_at").alias("response_id"), *ENTRY,
            F.col("city").alias("query"), "requested_at", "status", "attempts", "body", "error",
        ),
        landing_root, "geocode_responses", GEOCODE_RESPONSES,
    )

    answers = landed("geocode_responses", GEOCODE_RESPONSES)
    places = stage(entry_places(real, open_specs, cache, answers), "places")
    marks = stage(load_watermarks(read_stored_or_empty(spark, observations_path)), "marks")
    wanted = hourly_request_params(incremental_plan(real, places, marks).select(*ENTRY, "start_date", "end_date"), places).unionByName(
        hourly_request_params(shown, resolved_entries(geocode_locations(answers)))
    )
    params = stage(wanted, "wanted").join(landed("forecast_responses", FORECAST_RESPONSES), ENTRY, "left_anti")
    calls = forecast_requests(params).join(params.select(*ENTRY, "latitude", "longitude", "start_date", "end_date"), ENTRY)
    _land(
        fetch(calls).select(
            _response_id(*ENTRY, "requested_at").alias("response_id"), *ENTRY, "latitude", "longitude",
            F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"),
            "requested_at", "status", "attempts", "body", "error",
        ),
        landing_root, "forecast_responses", FORECAST_RESPONSES,
    )
    if not exists(spark, table_path(landing_root, "raw_hourly")):
        spark.createDataFrame([], RAW_HOURLY).write.parquet(table_path(landing_root, "raw_hourly"))

    runs = open_specs.where("NOT dry_run")
    records = stage(live_records(real, places, landed("forecast_responses", FORECAST_RESPONSES)), "records")
    # A run whose places are all stored beyond its window needs no call, and hasn't failed.
    needless = places.select("run_id").distinct().join(wanted.select("run_id"), "run_id", "left_anti")
    report = append_runs(log, runs, records, live_rows(records, runs, marks), observations_path, needless)
    refresh_cache(spark, cache_path, answers.join(runs.select("run_id"), "run_id", "left_semi"))
    outcomes = runs.select("run_id").join(report.failed_runs.withColumn("failed", F.lit(True)), "run_id", "left")
    outcomes = outcomes.select("run_id", F.col("failed").isNull().alias("fetched"))
    if preview_root:
        previews = write_dry_run_previews(spark, landing_root, preview_root)
        outcomes = outcomes.union(previews.join(dry, "run_id", "left_semi").select("run_id", F.col("outcome") == "ok"))
    if not outcomes.isEmpty() and outcomes.where("fetched").isEmpty():
        raise NothingFetched("no run of the batch fetched any record; nothing was appended or previewed")
    return report
