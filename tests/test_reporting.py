"""All reports are refreshed from one state of the table, and loads reach it whole or not at all."""

import pytest
from pyspark.sql import functions as F

from meteoflow import entrypoints as E
from meteoflow.operators import reports
from meteoflow.plans import load
from meteoflow.plans.reporting import load_and_report, refresh_reports
from meteoflow.sinks import versions
from meteoflow.sinks.files import exists
from meteoflow.sinks.versions import read_set
from meteoflow.sources.tables import Warehouse, read_stored_or_empty, scan_observations


def test_the_stored_rows_are_not_copied_to_report_on_them(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/odd"
    rows = Warehouse(spark, root).observations().count() + E.hourly_weather_load(spark, root).count()
    monkeypatch.setattr(E, "_run_folder", lambda *_: scratch)
    assert E.load_and_report(spark, root).count() == 7
    assert not exists(spark, f"{scratch}/observations")
    assert scan_observations(spark, f"{scratch}/observations").count() == rows


def test_readers_keep_the_old_reports_until_all_are_written(spark, data_dir, scratch, monkeypatch):
    observations = Warehouse(spark, f"{data_dir}/odd").observations()
    refresh_reports(observations.limit(0), f"{scratch}/reports")
    assert {rows.count() for rows in read_set(spark, f"{scratch}/reports").values()} == {0}
    broken = observations.withColumn("precipitation", F.raise_error(F.lit("a made-up stop")).cast("double"))
    with pytest.raises(Exception, match="made-up stop"):
        refresh_reports(broken, f"{scratch}/reports")
    assert {rows.count() for rows in read_set(spark, f"{scratch}/reports").values()} == {0}


def test_a_stopped_load_adds_no_row_and_a_restart_adds_all(spark, data_dir, scratch, monkeypatch):
    root, table, log = f"{data_dir}/odd", f"{scratch}/observations", f"{scratch}/log"

    def stop(*args):
        raise RuntimeError("a made-up stop before the rows are published")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "put_new", stop)
        with pytest.raises(RuntimeError, match="made-up stop"):
            load.load_observations(spark, root, table, log)
    assert read_stored_or_empty(spark, table).count() == 0
    report = load.load_observations(spark, root, table, log)
    assert report.partial_runs.count() == 0
    assert scan_observations(spark, table).count() == E.hourly_weather_load(spark, root).count() > 0
