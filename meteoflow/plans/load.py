"""Load jobs that write: append replays, dry-run previews, incremental loads, merges and backfills.

Each job records progress in a small load log (a Parquet table of run_id, phase,
counts) so that a restarted job resumes instead of appending a run twice:

* ``started`` is written before a run's rows are appended, with the number of rows
  the table already held for that run's load instant and the number it will add;
* ``appended`` (or ``failed``) is written once the append has committed.

A job's rows reach the table together, as one new version of it. On restart, runs logged ``appended``, ``failed`` or ``partial`` are skipped. A run
logged only ``started`` is checked against the table: if the table now holds all
its rows at its load instant, its append committed and it is marked ``appended``;
if it holds none, the run is loaded again; if it holds some (a stop in the middle
of the job commit), it is marked ``partial`` and reported, since appending again
would repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.operators.dedup import expected_labels, latest_observations, reclassify_categories
from meteoflow.operators.geocoding import refresh_location_cache
from meteoflow.operators.quality import other_spellings, with_spellings
from meteoflow.operators.runs import load_summary, load_watermarks, with_table_rows
from meteoflow.operators.transform import bad_timestamp_counts, bad_timestamp_rows, null_audit, transform_observations
from meteoflow.plans.landed import dry_run_preview, hourly_weather_load, landed_records, missing_hours, run_rows
from meteoflow.schemas import KNOWN_LOCATIONS, OBSERVATION_COLUMNS, PLACE, RAW_HOURLY
from meteoflow.sinks.files import exists
from meteoflow.sinks.tables import CSV_OPTIONS, append_observations, publish_observations_batch
from meteoflow.sinks.versions import changed_partitions, read_current, replace_table, table_exists
from meteoflow.sinks.work import stage, work_dir
from meteoflow.sources.tables import Warehouse, read_stored_or_empty, scan_observations

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("phase", T.StringType()),
        T.StructField("prior_rows", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


class LoadLog:
    """Append-only log of run phases for one target table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def write(self, entries: DataFrame, phase: str) -> None:
        now = datetime.now(timezone.utc)
        rows = entries.select(
            F.col("run_id").cast("bigint"),
            F.lit(phase).alias("phase"),
            F.col("prior_rows").cast("bigint") if "prior_rows" in entries.columns else F.lit(None).cast("bigint").alias("prior_rows"),
            F.col("rows").cast("bigint") if "rows" in entries.columns else F.lit(None).cast("bigint").alias("rows"),
            F.col("started_at").cast("timestamp"),
            F.lit(now).cast("timestamp").alias("logged_at"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def finished_runs(self) -> DataFrame:
        return self.read().where(F.col("phase").isin("appended", "failed", "partial")).select("run_id").distinct()

    def partial_runs(self) -> DataFrame:
        return self.read().where(F.col("phase") == "partial").select("run_id", "rows", "started_at").distinct()

    def unfinished_runs(self) -> DataFrame:
        log = self.read()
        started = log.where(F.col("phase") == "started").select("run_id", "prior_rows", "rows", "started_at")
        return started.join(self.finished_runs(), "run_id", "left_anti")


def _rows_at(table: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows the table holds at each run's load instant (runs: run_id, started_at)."""
    at = table.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    return runs.join(at, runs["started_at"] == at["ingested_at"], "left").select(
        "run_id", "started_at", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("prior_rows")
    )


def _recover(log: LoadLog, table: DataFrame) -> None:
    """Settle runs logged 'started' by the table's rows at their load instant after a stop."""
    pending = log.unfinished_runs()
    if pending.isEmpty():
        return
    now = _rows_at(table, pending.select("run_id", "started_at")).withColumnRenamed("prior_rows", "now_rows")
    checked = pending.join(now.select("run_id", "now_rows"), "run_id").withColumn(
        "_added", F.col("now_rows") - F.col("prior_rows")
    ).checkpoint(eager=True)
    complete = (F.col("_added") > 0) & (F.col("rows").isNull() | (F.col("_added") >= F.col("rows")))
    partial = (F.col("_added") > 0) & F.col("rows").isNotNull() & (F.col("_added") < F.col("rows"))
    log.write(checked.where(complete).select("run_id", "started_at", F.col("_added").alias("rows")), "appended")
    log.write(checked.where(partial).select("run_id", "started_at", F.col("_added").alias("rows")), "partial")


@dataclass
class LoadReport:
    """What one load job did, as small per-run tables."""

    summary: DataFrame        # load_summary: run_id, rows_fetched, rows_transformed, table_rows_after
    dropped: DataFrame        # run_id, dropped_rows: records dropped for an unparseable timestamp
    null_audit: DataFrame     # run_id, column_name, null_count
    failed_runs: DataFrame    # run_id of runs without any record; nothing was written for them
    partial_runs: DataFrame   # run_id, rows, started_at of runs a stop left partly appended
    rows: DataFrame | None = None  # run_id and the stored columns of the appended rows, from a live load


def load_observations(
    spark: SparkSession,
    landed_root: str,
    table_path: str,
    log_path: str,
    append: Callable[[DataFrame, str], None] = publish_observations_batch,
) -> LoadReport:
    """Replay every landed non-dry run not yet loaded and append its rows to the stored table.

    Runs without any record are logged as failed and write nothing; other runs still
    load. The table is partitioned by date. Counts are computed before the append.
    The batch's raw records are written once to the shared work folder. Streams follow
    only the table's own folder; for them pass `append_observations` as `append`.
    """
    work_dir(spark)  # readies checkpoints
    wh = Warehouse(spark, landed_root)
    log = LoadLog(spark, log_path)
    table = read_stored_or_empty(spark, table_path)
    _recover(log, table)
    runs = wh.run_specs().where(~F.col("dry_run")).join(log.finished_runs(), "run_id", "left_anti")
    # The batch's raw records feed four results (counts, null audit, dropped rows and
    # the append); materialising them once keeps the landed bodies to one parse.
    records = landed_records(wh).join(runs.select("run_id"), "run_id", "left_semi")
    records = stage(records, "records")
    summary = load_summary(runs, records, table).checkpoint(eager=True)
    dropped = bad_timestamp_counts(records).checkpoint(eager=True)
    audit = null_audit(records).checkpoint(eager=True)
    failed = summary.where(F.col("rows_fetched") == 0).select("run_id")
    loading = runs.join(failed, "run_id", "left_anti").select("run_id", "started_at")
    expected = summary.select("run_id", F.col("rows_transformed").alias("rows"))
    log.write(_rows_at(table, loading).join(expected, "run_id"), "started")
    append(run_rows(loading.join(runs.select("run_id", "dry_run"), "run_id"), records, dry_run=False), table_path)
    log.write(loading.join(summary.select("run_id", F.col("rows_transformed").alias("rows")), "run_id"), "appended")
    log.write(failed.join(runs.select("run_id", "started_at"), "run_id"), "failed")
    return LoadReport(summary, dropped, audit, failed, log.partial_runs())


def write_dry_run_previews(spark: SparkSession, landed_root: str, preview_root: str) -> DataFrame:
    """Write each dry run's rows as CSV under ``<preview_root>/run_id=<id>/``, replacing earlier previews.

    Only the folders of runs in this batch are replaced. A dry run without records
    fails and writes no folder. Returns the run outcome per dry run.
    """
    wh = Warehouse(spark, landed_root)
    records = landed_records(wh)
    rows = dry_run_preview(wh.run_specs(), records)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("run_id")
        .csv(preview_root)
    )
    counts = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    dry = wh.run_specs().where(F.col("dry_run")).select("run_id").join(counts, "run_id", "left")
    return dry.select(
        "run_id",
        F.when(F.coalesce(F.col("records"), F.lit(0)) == 0, F.lit("failed")).otherwise(F.lit("ok")).alias("outcome"),
    )


def incremental_rows(run_specs: DataFrame, records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Rows of non-dry runs newer than their place's watermark, advancing it run by run.

    Runs are taken in order of started_at, ties by run_id. A row is kept when its hour
    is later than both the stored watermark and every hour the earlier runs brought
    for its place: a dropped row can never raise the watermark, so the sequential
    rule equals this running maximum. The window runs over (place, run) groups.
    """
    return newer_rows(run_rows(run_specs, records, dry_run=False, keep=("run_id",)), run_specs, watermarks)


def newer_rows(rows: DataFrame, run_specs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """The rows (run_id and the stored columns) later than what their place held before their run.

    Both the per-run maxima and the final filter read the rows, which are therefore
    written once; the join on (place, run) is free to split a place with very many rows.
    """
    rows = stage(rows, "rows")
    runs = run_specs.select("run_id", "started_at")
    per_run = rows.groupBy(*PLACE, "run_id").agg(F.max("timestamp").alias("_run_max")).join(runs, "run_id")
    earlier = Window.partitionBy(*PLACE).orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    thresholds = (
        per_run.withColumn("_prev_max", F.max("_run_max").over(earlier))
        .join(watermarks.select(*PLACE, F.col("last_timestamp").alias("_mark")), PLACE, "left")
        .select(*PLACE, "run_id", F.greatest("_mark", "_prev_max").alias("_threshold"))
    )
    kept = rows.join(thresholds, [*PLACE, "run_id"]).where(
        F.col("_threshold").isNull() | (F.col("timestamp") > F.col("_threshold"))
    )
    return kept.select("run_id", *OBSERVATION_COLUMNS)


def open_runs(spark: SparkSession, run_specs: DataFrame, table_path: str, log_path: str) -> tuple[LoadLog, DataFrame]:
    """The load log, and the non-dry runs that it doesn't know as finished once stopped appends are settled."""
    log = LoadLog(spark, log_path)
    _recover(log, read_stored_or_empty(spark, table_path))
    return log, run_specs.where(~F.col("dry_run")).join(log.finished_runs(), "run_id", "left_anti").select(*run_specs.columns)


def append_runs(log: LoadLog, runs: DataFrame, records: DataFrame, rows: DataFrame, table_path: str, needless: DataFrame) -> LoadReport:
    """Append `rows` (run_id and the stored columns) of `runs` to the table, logging each run before and after.

    Runs without any of `records` fail, but for those in `needless` (run_id), which had nothing to fetch.
    """
    rows = stage(rows, "new")
    table = read_stored_or_empty(log.spark, table_path)
    per_run = lambda df, name: df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
    counts = runs.select("run_id", "started_at").join(per_run(records, "rows_fetched"), "run_id", "left")
    counts = stage(counts.join(per_run(rows, "rows_transformed"), "run_id", "left").fillna(0, ["rows_fetched", "rows_transformed"]), "counts")
    summary = stage(with_table_rows(counts, table), "summary")
    failed = stage(counts.where("rows_fetched = 0").join(needless, "run_id", "left_anti").select("run_id", "started_at"), "failed")
    loading = counts.join(failed, "run_id", "left_anti").select("run_id", "started_at", F.col("rows_transformed").alias("rows"))
    log.write(_rows_at(table, loading.select("run_id", "started_at")).join(loading.select("run_id", "rows"), "run_id"), "started")
    publish_observations_batch(rows, table_path)
    log.write(loading, "appended")
    log.write(failed, "failed")
    return LoadReport(summary, bad_timestamp_counts(records), null_audit(records), failed.select("run_id"), log.partial_runs(), rows)


def load_incremental(
    spark: SparkSession, landed_root: str, table_path: str, watermarks_path: str, log_path: str
) -> DataFrame:
    """Append only hours newer than each place's watermark, then store the advanced watermarks.

    Normally the stored watermarks are the starting point, so the table is not
    rescanned. After a stop between logging 'started' and 'appended', the watermarks
    are recomputed from the table itself: rows that did reach the table then raise
    the watermark and are not appended again. Returns the stored watermarks.
    """
    work_dir(spark)  # readies checkpoints
    wh = Warehouse(spark, landed_root)
    log = LoadLog(spark, log_path)
    table = read_stored_or_empty(spark, table_path)
    recovering = not log.unfinished_runs().isEmpty()
    if recovering or not table_exists(spark, watermarks_path):
        marks = load_watermarks(table)
    else:
        marks = read_current(spark, watermarks_path)
    _recover(log, table)
    runs = wh.run_specs().where(~F.col("dry_run")).join(log.finished_runs(), "run_id", "left_anti")
    kept = stage(incremental_rows(runs, landed_records(wh), marks).select(*OBSERVATION_COLUMNS), "kept")
    loading = runs.select("run_id", "started_at")
    expected = _rows_at(kept, loading).select("run_id", F.col("prior_rows").alias("rows"))
    log.write(_rows_at(table, loading).join(expected, "run_id"), "started")
    publish_observations_batch(kept, table_path)
    advanced = (
        marks.unionByName(load_watermarks(kept))
        .groupBy(*PLACE)
        .agg(
            F.max("last_timestamp").alias("last_timestamp"),
            F.max("last_ingested_at").alias("last_ingested_at"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
    )
    replace_table(spark, watermarks_path, lambda: advanced)
    log.write(runs.select("run_id", "started_at"), "appended")
    return read_current(spark, watermarks_path)


def merge_batch(
    spark: SparkSession,
    table_path: str,
    raw: DataFrame,
    ingested_at: datetime,
    *,
    only_touched_partitions: bool = False,
) -> None:
    """Merge a transformed batch into the stored table, keeping the newest row per place and hour.

    By default the whole table is deduplicated together with the batch, which also
    turns an append-only table into a newest-row table. Once a table is kept by
    merges (one row per place and hour everywhere), `only_touched_partitions` limits
    the work to the date partitions the batch touches: a place-hour's rows all carry
    the date of their hour, so they share one partition, and the rest of the table
    is neither read nor rewritten. The batch's distinct dates, bounded by its
    calendar span, are the partition filter.

    Safe to re-run at any time, also after other batches: the batch is merged into the
    table as it then is.
    """
    batch = stage(transform_observations(raw, ingested_at), "batch")
    dates = [r.date for r in batch.select("date").distinct().collect()] if only_touched_partitions else []
    if only_touched_partitions and not dates:
        return

    def merged() -> DataFrame:
        table = read_stored_or_empty(spark, table_path)
        if only_touched_partitions:
            table = table.where(F.col("date").isin(dates))
        return latest_observations(table.unionByName(batch))

    replace_table(spark, table_path, merged, partition_by="date", only_written_partitions=only_touched_partitions)


def backfill_labels(spark: SparkSession, table_path: str) -> None:
    """Recompute labels from each row's readings, writing only the dates on which a label is wrong."""
    def relabelled() -> DataFrame:
        table = scan_observations(spark, table_path)
        wrong = reduce(or_, (~F.col(name).eqNullSafe(label) for name, label in expected_labels(table).items()))
        return reclassify_categories(changed_partitions(table, table.where(wrong), "date"))

    replace_table(spark, table_path, relabelled, partition_by="date", only_written_partitions=True)


def unify_stored_names(spark: SparkSession, table_path: str) -> None:
    """Give each city name one spelling, writing only the dates on which another one is stored."""
    def unified() -> DataFrame:
        table = scan_observations(spark, table_path)
        spellings = stage(other_spellings(table), "spellings")
        changed = table.join(spellings, "city", "left_semi")
        return with_spellings(changed_partitions(table, changed, "date"), spellings)

    replace_table(spark, table_path, unified, partition_by="date", only_written_partitions=True)


def fill_missing_hours(
    spark: SparkSession, landed_root: str, table_path: str, append: Callable[[DataFrame, str], None] = append_observations
) -> datetime:
    """Append landed hours that the stored table lacks or holds without a temperature; returns the instant they carry.

    Hours already filled are no longer missing, so a repeated or restarted call appends
    only what is left. With `publish_observations_batch` as `append`, readers see all of them or none.
    """
    now = datetime.now(timezone.utc)
    wh = Warehouse(spark, landed_root)
    landed = hourly_weather_load(wh.run_specs(), landed_records(wh))
    rows = missing_hours(read_stored_or_empty(spark, table_path), landed).withColumn("ingested_at", F.lit(now).cast("timestamp"))
    append(stage(rows, "missing"), table_path)
    return now


def refresh_cache(spark: SparkSession, cache_path: str, geocode_responses: DataFrame) -> None:
    """Replace the location cache with the cache merged with fresh geocoding results."""
    def refreshed() -> DataFrame:
        cache = (
            read_current(spark, cache_path, KNOWN_LOCATIONS)
            if table_exists(spark, cache_path)
            else spark.createDataFrame([], KNOWN_LOCATIONS)
        )
        return refresh_location_cache(cache, geocode_responses)

    replace_table(spark, cache_path, refreshed)


def store_watermarks(spark: SparkSession, table_path: str, watermarks_path: str) -> None:
    """Compute the per-place watermarks of the stored table and store them as a table."""
    replace_table(spark, watermarks_path, lambda: load_watermarks(scan_observations(spark, table_path)))


def quarantine_bad_timestamps(raw: DataFrame, quarantine_path: str, landed_on: date | None = None) -> DataFrame:
    """Write a landed batch's records with an unparseable timestamp to a quarantine table, and their counts per run.

    Both tables, ``records`` and ``counts`` below the path, have one partition for each day
    of landing (by default today, UTC), however many runs it holds. A repeated call for a
    day replaces that day's. Returns the batch's counts: run_id, dropped_rows.
    """
    spark, day = raw.sparkSession, landed_on or datetime.now(timezone.utc).date()
    for name, rows in (("records", bad_timestamp_rows(raw)), ("counts", bad_timestamp_counts(raw))):
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{quarantine_path}/{name}/landed_on={day}")
    return spark.read.parquet(f"{quarantine_path}/counts/landed_on={day}")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined records of all days, in the raw layout."""
    return spark.read.schema(RAW_HOURLY).parquet(f"{quarantine_path}/records").select(*RAW_HOURLY.fieldNames())


def report_transform(raw: DataFrame, report_path: str) -> tuple[DataFrame, DataFrame]:
    """Write what a transform of the records drops and leaves missing, per run.

    Returns both tables as written below the path: ``dropped`` (run_id, dropped_rows) and
    ``missing`` (run_id, column_name, null_count).
    """
    bad_timestamp_counts(raw).write.mode("overwrite").parquet(f"{report_path}/dropped")
    null_audit(raw).write.mode("overwrite").parquet(f"{report_path}/missing")
    return tuple(raw.sparkSession.read.parquet(f"{report_path}/{name}") for name in ("dropped", "missing"))

