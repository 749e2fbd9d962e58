"""Load jobs that write: replay with restart, previews, incremental loads, merges and backfills."""

import shutil
from datetime import datetime, timezone

import pytest
from meteoflow.operators.runs import load_watermarks
from meteoflow.plans import load
from meteoflow.plans.landed import dry_run_preview, hourly_weather_load, landed_records, run_rows
from meteoflow.sinks.versions import read_current
from meteoflow.sources.tables import Warehouse, scan_observations
from meteoflow.schemas import OBSERVATION_COLUMNS
from tests.compare import normalized


def rows_of(df):
    return normalized(tuple(r) for r in df.select(*df.columns).collect())


@pytest.fixture(scope="module")
def landing(data_dir, tmp_path_factory):
    """A writable copy of the odd tables whose observations table is a folder."""
    root = str(tmp_path_factory.mktemp("landing"))
    for name in ["run_specs", "geocode_responses", "forecast_responses", "raw_hourly", "known_locations", "observations"]:
        shutil.copy(f"{data_dir}/odd/{name}.parquet", f"{root}/{name}.parquet")
    return root


def test_load_appends_expected_rows_and_restart_adds_nothing(spark, landing, scratch):
    table, log = f"{scratch}/observations", f"{scratch}/load_log"
    report = load.load_observations(spark, landing, table, log)
    wh = Warehouse(spark, landing)
    expected = hourly_weather_load(wh.run_specs(), landed_records(wh))
    stored = scan_observations(spark, table)
    assert rows_of(stored) == rows_of(expected)
    assert stored.columns == OBSERVATION_COLUMNS
    summary = {r.run_id: r for r in report.summary.collect()}
    assert sum(r.rows_transformed for r in summary.values()) == stored.count()
    load.load_observations(spark, landing, table, log)
    assert scan_observations(spark, table).count() == stored.count()


def brute_force_incremental(spark, landing):
    """The incremental rule applied run by run in plain Python (test-sized data only)."""
    wh = Warehouse(spark, landing)
    marks = {tuple(r[:3]): r.last_timestamp for r in load_watermarks(wh.observations()).collect()}
    rows = run_rows(wh.run_specs(), landed_records(wh), dry_run=False, keep=("run_id",)).collect()
    order = {r.run_id: (r.started_at, r.run_id) for r in wh.run_specs().collect()}
    kept = []
    for run in sorted({r.run_id for r in rows}, key=order.get):
        batch = [r for r in rows if r.run_id == run]
        keep = [r for r in batch if marks.get((r.city, r.latitude, r.longitude)) is None or r.timestamp > marks[(r.city, r.latitude, r.longitude)]]
        for r in keep:
            key = (r.city, r.latitude, r.longitude)
            marks[key] = max(filter(None, [marks.get(key), r.timestamp]))
        kept += keep
    return normalized(tuple(r)[1:] for r in kept)


def test_incremental_rows_match_run_by_run_rule(spark, landing):
    wh = Warehouse(spark, landing)
    got = load.incremental_rows(wh.run_specs(), landed_records(wh), load_watermarks(wh.observations())).drop("run_id")
    assert rows_of(got) == brute_force_incremental(spark, landing)


def test_refresh_cache_replaces_table(spark, landing, scratch):
    cache = f"{scratch}/cache"
    wh = Warehouse(spark, landing)
    wh.known_locations().write.parquet(cache)
    load.refresh_cache(spark, cache, wh.geocode_responses())
    got = read_current(spark, cache)
    assert got.count() == got.select("query").distinct().count()
    assert got.count() >= wh.known_locations().select("query").distinct().count() - 5


def test_backfill_and_merges_keep_later_rows(spark, data_dir, scratch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    table = f"{scratch}/observations"
    stored = wh.observations().limit(200)
    for _ in range(2):
        load.append_observations(stored, table)
        load.backfill_labels(spark, table)
    assert read_current(spark, table).count() == 400

    raw = wh.raw_hourly().where("try_to_timestamp(timestamp) IS NOT NULL")
    one, two = raw.where("run_id % 2 = 0"), raw.where("run_id % 2 = 1")
    merged = f"{scratch}/merged"
    first, second = datetime(2026, 6, 1, tzinfo=timezone.utc), datetime(2026, 6, 2, tzinfo=timezone.utc)
    load.merge_batch(spark, merged, one, first)
    load.merge_batch(spark, merged, two, second)
    after = read_current(spark, merged).count()
    load.merge_batch(spark, merged, one, first)
    assert read_current(spark, merged).count() == after


def test_work_folder_comes_from_the_session(spark):
    from meteoflow.sinks.work import scratch_path, work_dir

    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first.startswith(configured.rstrip("/") + "/x-") and first != second
