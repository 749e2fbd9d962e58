"""One function per job and report, each taking (spark, root) and returning a DataFrame.

`root` is the folder that holds the job's tables as ``<root>/<name>.parquet``:
run_specs, geocode_responses, forecast_responses, raw_hourly, observations,
known_locations and load_log. None of these tables is changed: a job that writes (an append, merge,
backfill or stream) does so in a fresh folder under the shared work folder and returns
what it reads back. Jobs that rewrite the stored
observations, fill holes in them or refresh the reports begin with a table that shares their rows. To write to a table of your own, call the functions in
meteoflow.plans and meteoflow.streaming with its path.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import climate, dedup, forecast, geocoding, history, instants, nearest, planning, quality, reports, runs, spells, transform
from meteoflow.plans import landed, live, load, percentiles, reporting
from meteoflow.schemas import (
    DAILY_DIGEST,
    HEAT_ALERTS,
    JOINED_LOADS,
    KEY_COUNTS,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
    PLACE,
    PLACE_HOUR,
    RAIN_HOURS,
    SILENCES,
    TEMPERATURE_SUMMARIES,
)
from meteoflow.sinks import catalog
from meteoflow.sinks.tables import append_observations, publish_observations_batch, read_csv_preview
from meteoflow.sinks.versions import begin_as, read_current, table_exists
from meteoflow.sinks.work import scratch_path
from meteoflow.sources.hourly import answered_hours
from meteoflow.sources.tables import Warehouse, read_stored_or_empty, table_path
from meteoflow.streaming import jobs
from meteoflow.streaming.sources import read_keyed_table, run_available


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# Ingest: planning, geocoding and flattening of landed responses.


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_requests(_wh(spark, root).run_specs())


def geocode_locations(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.geocode_locations(_wh(spark, root).geocode_responses())


def hourly_request_params(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return planning.hourly_request_params(planning.plan_requests(wh.run_specs()), landed.resolved_places(wh))


def flatten_hourly(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return forecast.flatten_hourly(wh.forecast_responses(), landed.resolved_places(wh))


def hourly_weather(
    spark: SparkSession, root: str, places: DataFrame | None = None, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Hourly weather by place and time, with the landed responses as the service's answers."""
    return answered_hours(_wh(spark, root).forecast_responses(), places, first, last)


def geocode_cache_misses(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return planning.geocode_cache_misses(planning.plan_requests(wh.run_specs()), wh.known_locations())


def refresh_location_cache(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    cache = f"{_run_folder(spark, 'cache')}/known_locations"
    wh.known_locations().write.parquet(cache)
    load.refresh_cache(spark, cache, wh.geocode_responses())
    return read_current(spark, cache)


def geocode_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.geocode_name_mismatch(geocoding.geocode_locations(_wh(spark, root).geocode_responses()))


def response_completeness(spark: SparkSession, root: str) -> DataFrame:
    return forecast.response_completeness(_wh(spark, root).forecast_responses())


def ingest_cities(spark: SparkSession, root: str) -> DataFrame:
    return landed.landed_records(_wh(spark, root))


def read_raw_records(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).raw_hourly()


def scan_observations(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).observations()


# Run accounting.


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return runs.fetch_status_summary(wh.geocode_responses(), wh.forecast_responses())


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    specs = wh.run_specs()
    return runs.run_outcomes(specs, planning.plan_requests(specs), landed.resolved_places(wh), landed.landed_records(wh))


def skipped_cities(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return runs.skipped_cities(
        planning.plan_requests(wh.run_specs()), wh.geocode_responses(), wh.forecast_responses()
    )


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return runs.load_summary(wh.run_specs(), landed.landed_records(wh), wh.observations())


def load_watermarks(spark: SparkSession, root: str) -> DataFrame:
    marks = f"{_run_folder(spark, 'watermarks')}/marks"
    load.store_watermarks(spark, _wh(spark, root).path("observations"), marks)
    return read_current(spark, marks)


def incremental_plan(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return planning.incremental_plan(
        planning.plan_requests(wh.run_specs()),
        landed.resolved_places(wh),
        runs.load_watermarks(wh.observations()),
    )


# Transform and loads.


def transform_observations(spark: SparkSession, root: str) -> DataFrame:
    raw = _wh(spark, root).raw_hourly()
    load.report_transform(raw, _run_folder(spark, "transform-report"))
    return transform.transform_observations(raw)


def bad_timestamp_rows(spark: SparkSession, root: str) -> DataFrame:
    quarantine = _run_folder(spark, "quarantine")
    load.quarantine_bad_timestamps(_wh(spark, root).raw_hourly(), quarantine)
    return load.read_quarantine(spark, quarantine)


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    return transform.null_audit(_wh(spark, root).raw_hourly())


def hourly_weather_load(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "hourly-load")
    load.load_observations(spark, root, f"{base}/observations", f"{base}/log")
    load.write_dry_run_previews(spark, root, f"{base}/previews")
    return read_stored_or_empty(spark, f"{base}/observations")


def dry_run_preview(spark: SparkSession, root: str) -> DataFrame:
    preview = f"{_run_folder(spark, 'preview')}/runs"
    load.write_dry_run_previews(spark, root, preview)
    return read_csv_preview(spark, preview, with_run_id=True)


def incremental_weather_load(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "incremental-load")
    load.store_watermarks(spark, _wh(spark, root).path("observations"), f"{base}/marks")
    load.load_incremental(spark, root, f"{base}/observations", f"{base}/marks", f"{base}/log")
    return read_stored_or_empty(spark, f"{base}/observations")


def live_weather_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the live load on the stored table, with landed answers in place of the services'; returns the rows it appended."""
    wh, base = _wh(spark, root), _run_folder(spark, "live-load")
    append_observations(wh.observations(), f"{base}/observations")
    wh.known_locations().write.parquet(table_path(base, "known_locations"))
    fetch = live.landed_answers(wh.geocode_responses(), wh.forecast_responses())
    report = live.run_live(spark, wh.run_specs().where("NOT dry_run"), base, f"{base}/observations", f"{base}/log", fetch=fetch)
    return report.rows.select(*OBSERVATION_COLUMNS)


def load_and_report(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "load-and-report")
    begin_as(spark, f"{base}/observations", _wh(spark, root).path("observations"))
    return reporting.load_and_report(spark, root, f"{base}/observations", f"{base}/log", f"{base}/reports")


def upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    table = f"{_run_folder(spark, 'upsert')}/observations"
    begin_as(spark, table, wh.path("observations"))
    load.merge_batch(spark, table, wh.raw_hourly(), datetime.now(timezone.utc))
    return read_stored_or_empty(spark, table)


def backfill_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    table = f"{_run_folder(spark, 'missing-hours')}/observations"
    begin_as(spark, table, _wh(spark, root).path("observations"))
    filled_at = load.fill_missing_hours(spark, root, table, publish_observations_batch)
    return read_stored_or_empty(spark, table).where(F.col("ingested_at") == F.lit(filled_at))


def unify_city_names(spark: SparkSession, root: str) -> DataFrame:
    table = f"{_run_folder(spark, 'names')}/observations"
    begin_as(spark, table, _wh(spark, root).path("observations"))
    load.unify_stored_names(spark, table)
    return read_stored_or_empty(spark, table)


def publish_observations(spark: SparkSession, root: str, database: str = "weather", table: str | None = None) -> DataFrame:
    """Publish the observations under a new name, by default one not used before, and describe the table."""
    folder = _run_folder(spark, "published")
    name = catalog.publish_observations(_wh(spark, root).observations(), database, table or f"observations_{folder[-32:]}", folder)
    return catalog.data_dictionary(catalog.named_observations(spark, name))


def reclassify_categories(spark: SparkSession, root: str) -> DataFrame:
    table = f"{_run_folder(spark, 'backfill')}/observations"
    begin_as(spark, table, _wh(spark, root).path("observations"))
    load.backfill_labels(spark, table)
    return read_stored_or_empty(spark, table)


# Data quality.


def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    return dedup.latest_observations(_wh(spark, root).observations())


def observations_in_utc(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return instants.observations_in_utc(wh.observations(), wh.forecast_responses())


def category_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return dedup.category_mismatches(_wh(spark, root).observations())


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_wh(spark, root).observations())


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_conflicts(_wh(spark, root).observations())


def shared_city_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_city_names(_wh(spark, root).observations())


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_name_variants(_wh(spark, root).observations())


def hourly_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.hourly_gaps(_wh(spark, root).observations())


def weather_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.weather_code_coverage(_wh(spark, root).observations())


def load_lag(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_lag(_wh(spark, root).observations())


def reload_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.reload_overlap(_wh(spark, root).observations())


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.forecast_revisions(_wh(spark, root).observations())


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.forecast_accuracy(wh.observations(), wh.forecast_responses())


def load_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return runs.load_run_audit(load_summary(spark, root), _wh(spark, root).load_log())


def approx_distinct_hours(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_hours(_wh(spark, root).observations())


# Reports.


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_summary(_wh(spark, root).observations())


def daily_summary_latest(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_summary_latest(_wh(spark, root).observations())


def hottest_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.hottest_hours(_wh(spark, root).observations())


def hottest_hours_per_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.hottest_hours_per_city(_wh(spark, root).observations())


def heat_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.heat_distribution(_wh(spark, root).observations())


def wind_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.wind_distribution(_wh(spark, root).observations())


def condition_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_frequency(_wh(spark, root).observations())


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_profile(_wh(spark, root).observations())


def rainfall_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.rainfall_ranking(_wh(spark, root).observations())


def city_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_overview(_wh(spark, root).observations())


def rainy_streaks(spark: SparkSession, root: str) -> DataFrame:
    return reports.rainy_streaks(_wh(spark, root).observations())


def heat_streaks(spark: SparkSession, root: str) -> DataFrame:
    return reports.heat_streaks(_wh(spark, root).observations())


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary(_wh(spark, root).observations())


def temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.temperature_percentiles(_wh(spark, root).observations())


def heat_streak_history(spark: SparkSession, root: str) -> DataFrame:
    return spells.heat_streak_history(_wh(spark, root).observations())


def heat_wave_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return spells.heat_wave_overlaps(_wh(spark, root).observations())


def wettest_day_window(spark: SparkSession, root: str) -> DataFrame:
    return spells.wettest_day_window(_wh(spark, root).observations())


def climate_rollup(spark: SparkSession, root: str) -> DataFrame:
    return climate.climate_rollup(_wh(spark, root).observations())


def percentile_history(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the stored observations by city and date, then answer from the summaries."""
    path = f"{scratch_path(spark, 'percentile_history')}/summaries"
    percentiles.add_to_summaries(spark, path, _wh(spark, root).observations())
    if not table_exists(spark, path):
        return percentiles.percentile_history(spark.createDataFrame([], TEMPERATURE_SUMMARIES))
    return percentiles.percentile_history(read_current(spark, path, TEMPERATURE_SUMMARIES))


def nearest_place_fill(spark: SparkSession, root: str) -> DataFrame:
    return nearest.nearest_place_fill(_wh(spark, root).observations())


def readings_as_known(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return history.readings_as_known(wh.run_specs(), landed.landed_records(wh), wh.observations())


def replay_difference(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return history.replay_difference(wh.observations(), landed.hourly_weather_load(wh.run_specs(), landed.landed_records(wh)))


# Streams: each call runs the stream over everything landed under `root`, into fresh
# sink and checkpoint folders under the session's shared work folder, and returns
# the table the stream maintains once it has caught up.


def _run_folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def stream_observations_load(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    base = _run_folder(spark, "stream_observations_load")
    run_available(
        jobs.start_forecast_load(
            spark, wh.path("forecast_responses"), landed.resolved_places(wh), wh.run_specs(),
            f"{base}/observations", f"{base}/checkpoint",
        )
    )
    return read_stored_or_empty(spark, f"{base}/observations")


def stream_raw_transform(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    base = _run_folder(spark, "stream_raw_transform")
    for query in jobs.start_raw_transform(
        spark, wh.path("raw_hourly"), wh.run_specs(), f"{base}/observations", f"{base}/quarantine", f"{base}/checkpoint"
    ):
        run_available(query)
    return read_stored_or_empty(spark, f"{base}/observations")


def stream_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "stream_daily_summary")
    run_available(jobs.start_daily_summary(spark, _wh(spark, root).path("observations"), f"{base}/table", f"{base}/checkpoint"))
    return read_keyed_table(spark, f"{base}/table", ["city", "date"], DAILY_DIGEST)


def stream_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "stream_duplicate_keys")
    run_available(jobs.start_duplicate_counts(spark, _wh(spark, root).path("observations"), f"{base}/table", f"{base}/checkpoint"))
    counts = read_keyed_table(spark, f"{base}/table", ["city", "timestamp"], KEY_COUNTS)
    return counts.where("row_count > 1")


def stream_heat_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "stream_heat_alerts")
    run_available(jobs.start_heat_alerts(spark, _wh(spark, root).path("observations"), f"{base}/table", f"{base}/checkpoint"))
    return read_keyed_table(spark, f"{base}/table", [*PLACE, "date"], HEAT_ALERTS)


def stream_latest_observations(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "stream_latest_observations")
    run_available(jobs.start_latest_observations(spark, _wh(spark, root).path("observations"), f"{base}/table", f"{base}/checkpoint"))
    return read_keyed_table(spark, f"{base}/table", PLACE_HOUR, OBSERVATIONS)


def stream_rain_spells(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "stream_rain_spells")
    run_available(jobs.start_rain_hours(spark, _wh(spark, root).path("observations"), f"{base}/table", f"{base}/checkpoint"))
    return spells.rain_spells(read_keyed_table(spark, f"{base}/table", PLACE_HOUR, RAIN_HOURS))


def stream_silent_places(spark: SparkSession, root: str) -> DataFrame:
    base = _run_folder(spark, "stream_silent_places")
    run_available(jobs.start_silence_alerts(spark, _wh(spark, root).path("observations"), f"{base}/table", f"{base}/checkpoint"))
    return read_keyed_table(spark, f"{base}/table", [*PLACE, "silent_since"], SILENCES).where("silent").drop("silent")


def stream_joined_loads(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    base = _run_folder(spark, "stream_joined_loads")
    run_available(
        jobs.start_joined_loads(spark, wh.path("geocode_responses"), wh.path("forecast_responses"), f"{base}/table", f"{base}/checkpoint")
    )
    return read_keyed_table(spark, f"{base}/table", ["run_id", "position"], JOINED_LOADS)
