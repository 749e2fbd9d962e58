"""Per-run accounting: outcomes, skipped entries, API call status, load counts and watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.ordering import first_per_key, largest_first
from meteoflow.functions.parse import parse_local_timestamp
from meteoflow.operators.landing import drop_landed_copies, with_parsed_json
from meteoflow.schemas import GEOCODE_BODY, GEOCODE_HIT, HOURLY_BODY, PLACE

ENTRY = ["run_id", "position"]


def run_outcomes(run_specs: DataFrame, plan: DataFrame, resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Per run: planned entries, resolved entries, fetched records, and 'failed' when nothing was fetched."""
    entries = plan.groupBy("run_id").agg(F.count(F.lit(1)).alias("entries"))
    hits = plan.select(*ENTRY).join(resolved.select(*ENTRY), ENTRY).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("resolved")
    )
    fetched = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    joined = (
        run_specs.select("run_id", "dry_run")
        .join(entries, "run_id", "left")
        .join(hits, "run_id", "left")
        .join(fetched, "run_id", "left")
    )
    records_n = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return joined.select(
        "run_id",
        "dry_run",
        F.coalesce(F.col("entries"), F.lit(0)).cast("int").alias("entries"),
        F.coalesce(F.col("resolved"), F.lit(0)).cast("int").alias("resolved"),
        records_n.alias("records"),
        F.when(records_n == 0, F.lit("failed")).otherwise(F.lit("ok")).alias("outcome"),
    )


def _newest_response(responses: DataFrame, columns: list[str]) -> DataFrame:
    """Per plan entry, its landed response with the largest response_id."""
    distinct = drop_landed_copies(responses.select("response_id", *ENTRY, *columns))
    return first_per_key(distinct, ENTRY, [largest_first(F.col("response_id"))])


def skipped_cities(plan: DataFrame, geocode_responses: DataFrame, forecast_responses: DataFrame) -> DataFrame:
    """Each plan entry that yielded no data, with the first failing check as its reason.

    Checks in order: no geocoding response, a failed call, no results, an unusable
    first hit (or a body that is not JSON); then, only for entries with a
    forecast response: a failed call, no hourly block, an empty time array.
    """
    geo = with_parsed_json(_newest_response(geocode_responses, ["status", "body"]), "body", GEOCODE_BODY, "_g").select(
        *ENTRY,
        F.lit(True).alias("_geo"),
        F.col("status").alias("_g_status"),
        F.col("body").isNull().alias("_g_nobody"),
        (F.json_object_keys("body").isNotNull() | F.json_array_length("body").isNotNull()).alias("_g_json"),
        F.col("_g.results").alias("_results"),
    )
    fc = with_parsed_json(_newest_response(forecast_responses, ["status", "body"]), "body", HOURLY_BODY, "_f").select(
        *ENTRY,
        F.lit(True).alias("_fc"),
        F.col("status").alias("_f_status"),
        F.col("_f.hourly").alias("_h"),
        F.col("body").isNull().alias("_f_nobody"),
    )
    joined = plan.select(*ENTRY, "city").join(geo, ENTRY, "left").join(fc, ENTRY, "left")
    hit = F.from_json(F.get(F.col("_results"), 0), GEOCODE_HIT)
    usable_hit = (
        hit["name"].isNotNull()
        & hit["latitude"].try_cast("double").isNotNull()
        & hit["longitude"].try_cast("double").isNotNull()
    )
    reason = (
        F.when(F.col("_geo").isNull(), F.lit("no_response"))
        .when(F.coalesce(F.col("_g_status") != 200, F.lit(True)) | F.col("_g_nobody"), F.lit("geocode_failed"))
        .when(~F.col("_g_json"), F.lit("bad_hit"))
        .when(F.coalesce(F.size(F.col("_results")), F.lit(0)) == 0, F.lit("no_results"))
        .when(~F.coalesce(usable_hit, F.lit(False)), F.lit("bad_hit"))
        .when(F.col("_fc").isNull(), F.lit(None))
        .when(F.coalesce(F.col("_f_status") != 200, F.lit(True)) | F.col("_f_nobody"), F.lit("forecast_failed"))
        .when(F.col("_h").isNull(), F.lit("no_hourly"))
        .when(F.coalesce(F.size(F.col("_h.time")), F.lit(0)) == 0, F.lit("empty_time"))
    )
    return joined.select(*ENTRY, "city", reason.alias("reason")).where(F.col("reason").isNotNull())


def fetch_status_summary(geocode_responses: DataFrame, forecast_responses: DataFrame) -> DataFrame:
    """Distinct landed calls and calls with a body, by source, status and attempts."""

    def calls(df: DataFrame, source: str) -> DataFrame:
        slim = df.select("response_id", "status", "attempts", F.col("body").isNotNull().alias("_has_body"))
        return drop_landed_copies(slim).withColumn("source", F.lit(source))

    both = calls(geocode_responses, "geocode").unionByName(calls(forecast_responses, "forecast"))
    return both.groupBy("source", "status", "attempts").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if("_has_body").alias("with_body")
    )


def load_summary(run_specs: DataFrame, records: DataFrame, observations: DataFrame) -> DataFrame:
    """Per non-dry run: records fetched, records kept, and the table's row count after its append.

    Runs append in order of started_at (ties by run_id) on top of the current table.
    """
    counts = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_fetched"),
        F.count_if(parse_local_timestamp(F.col("timestamp")).isNotNull()).alias("rows_transformed"),
    )
    runs = run_specs.where(~F.col("dry_run")).select("run_id", "started_at").join(counts, "run_id", "left")
    runs = runs.select(
        "run_id",
        "started_at",
        F.coalesce(F.col("rows_fetched"), F.lit(0)).cast("bigint").alias("rows_fetched"),
        F.coalesce(F.col("rows_transformed"), F.lit(0)).cast("bigint").alias("rows_transformed"),
    )
    return with_table_rows(runs, observations)


def with_table_rows(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """(run_id, rows_fetched, rows_transformed, table_rows_after) of runs that append rows_transformed rows one after the other.

    The running total is a sum over the days before, of which a calendar holds few, and a
    sum over the runs of the same day.
    """
    stored = observations.select(F.count(F.lit(1))).scalar()
    runs = runs.withColumn("_day", F.floor(F.unix_seconds("started_at") / 86_400))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("_day").agg(F.sum("rows_transformed").alias("_rows"))
    days = days.select(F.col("_day").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy("_day").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.join(days, F.col("_day").eqNullSafe(F.col("_of"))).select(
        "run_id",
        "rows_fetched",
        "rows_transformed",
        (stored + F.col("_before") + F.sum("rows_transformed").over(upto)).cast("bigint").alias("table_rows_after"),
    )


def load_watermarks(observations: DataFrame) -> DataFrame:
    """Per place: latest stored hour, latest load instant and row count."""
    return observations.groupBy(*PLACE).agg(
        F.max("timestamp").alias("last_timestamp"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def load_run_audit(summary: DataFrame, load_log: DataFrame) -> DataFrame:
    """Attempts, outcome and seconds per phase of every run in `summary`, next to its row counts.

    Log entries that landed twice count once; the order is logged_at, then entry_id. The
    phases are timed within the last attempt, which begins at the last 'started' entry,
    and there the first entry of a phase counts. A run that completed after a restart is
    'recovered'; one without a 'completed' entry in its last attempt is 'unfinished'.
    """
    log = load_log.select("entry_id", "run_id", "phase", "logged_at").dropDuplicates(["entry_id"])
    order = F.struct("logged_at", "entry_id")
    last_start = F.max(F.when(F.col("phase") == "started", order)).over(Window.partitionBy("run_id"))
    marked = log.withColumn("_last", F.coalesce(order >= last_start, F.lit(False)))
    first = lambda phase: F.min(F.when(F.col("_last") & (F.col("phase") == phase), F.col("logged_at")))
    phases = ["started", "fetched", "transformed", "loaded", "completed"]
    runs = marked.groupBy("run_id").agg(
        F.count_if(F.col("phase") == "started").alias("attempts"),
        F.min(F.when(F.col("phase") == "started", F.col("logged_at"))).alias("first_started_at"),
        F.max_by("phase", order).alias("last_phase"),
        *[first(phase).alias(f"_{phase}") for phase in phases],
    )
    seconds = lambda a, b: (F.unix_micros(f"_{b}") - F.unix_micros(f"_{a}")) / 1e6
    attempts = F.coalesce("attempts", F.lit(0)).cast("bigint")
    done = F.when(attempts > 1, "recovered").otherwise("completed")
    return summary.join(runs, "run_id", "left").select(
        "run_id", attempts.alias("attempts"), "first_started_at", F.col("_completed").alias("completed_at"),
        seconds("started", "fetched").alias("fetch_s"), seconds("fetched", "transformed").alias("transform_s"),
        seconds("transformed", "loaded").alias("load_s"), "last_phase",
        F.when(F.col("_completed").isNotNull(), done).otherwise("unfinished").alias("outcome"),
        "rows_fetched", "rows_transformed", "table_rows_after",
    )
