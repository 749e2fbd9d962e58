"""Streams over files landing in two waves, restarted from their checkpoint in between.

The final tables must equal the batch results exactly: no row lost or repeated,
whatever the micro-batch boundaries and arrival order.
"""

import glob
import os
import shutil

import pytest

from meteoflow.operators.dedup import latest_observations
from meteoflow.operators.forecast import flatten_hourly
from meteoflow.plans.landed import resolved_places, run_rows
from meteoflow.sources.tables import Warehouse, read_stored_or_empty
from meteoflow.streaming import jobs
from meteoflow.streaming.sources import KeyedBatchSink, read_keyed_table, run_available
from tests.compare import normalized


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


def parts(spark, df, folder, n, order=None):
    """Write df as about n Parquet part files and return their paths in landing order.

    With `order`, rows are sorted first and cut into consecutive files, so rows that
    sort late also land late.
    """
    if order is None:
        df.repartition(n).write.parquet(folder)
    else:
        per_file = max(1, df.count() // n)
        df.orderBy(order).coalesce(1).write.option("maxRecordsPerFile", per_file).parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/odd")


def test_forecast_stream_drops_copies_and_resumes(spark, odd, scratch):
    responses = odd.forecast_responses()
    copies = responses.where("status = 200").limit(3)
    files = parts(spark, responses, f"{scratch}/all", 4) + parts(spark, copies, f"{scratch}/again", 1)
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    resolved = resolved_places(odd)
    land(files[:2], landing)
    run_available(jobs.start_forecast_load(spark, landing, resolved, odd.run_specs(), table, ck, max_files_per_trigger=1))
    land(files[2:], landing)
    run_available(jobs.start_forecast_load(spark, landing, resolved, odd.run_specs(), table, ck, max_files_per_trigger=1))
    expected = run_rows(odd.run_specs(), flatten_hourly(odd.forecast_responses(), resolved), dry_run=False)
    assert rows_of(read_stored_or_empty(spark, table)) == rows_of(expected)


def test_forecast_stream_with_bounded_copy_delay(spark, odd, scratch):
    responses = odd.forecast_responses()
    files = parts(spark, responses, f"{scratch}/all", 3)
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    land(files, landing)
    resolved = resolved_places(odd)
    run_available(jobs.start_forecast_load(spark, landing, resolved, odd.run_specs(), table, ck, copies_within="3650 days"))
    expected = run_rows(odd.run_specs(), flatten_hourly(odd.forecast_responses(), resolved), dry_run=False)
    assert rows_of(read_stored_or_empty(spark, table)) == rows_of(expected)


def test_maintained_tables_are_written_whole_at_intervals(spark, scratch):
    schema = spark.createDataFrame([], "key long, value long").schema
    sink = KeyedBatchSink(f"{scratch}/table", ["key"], whole_every=2)
    for n in [0, 1, 2, 2, 3]:  # micro-batch 2 is replayed
        sink(spark.createDataFrame([(0, n), (n, 10 * n)][n == 0:], schema), n)
    now = read_keyed_table(spark, f"{scratch}/table", ["key"], schema)
    assert {tuple(r) for r in now.collect()} == {(0, 3), (1, 10), (2, 20), (3, 30)}
    assert spark.read.parquet(f"{scratch}/table/batch_id=2").count() == 3
