"""Rewrites of a table that others read: all or nothing, one at a time, and no more than what changed."""

import glob

import pytest
from pyspark.sql import functions as F

from meteoflow import entrypoints as E
from meteoflow.plans import load
from meteoflow.sinks import versions
from meteoflow.sinks.versions import read_current, replace_table
from meteoflow.sources.tables import scan_observations


def ids(spark, path):
    return sorted(r.id for r in read_current(spark, path).collect())


def test_rewrites_and_appends_follow_each_other(spark, scratch):
    target = f"{scratch}/table"
    spark.range(3).write.parquet(target)
    tenfold = lambda: read_current(spark, target).selectExpr("id * 10 AS id")
    replace_table(spark, target, tenfold)
    spark.range(5, 7).write.mode("append").parquet(versions.append_path(spark, target))
    replace_table(spark, target, tenfold)
    assert ids(spark, target) == [0, 50, 60, 100, 200]


@pytest.mark.parametrize("step", ["compute", "children", "put_new"])
def test_a_stop_leaves_the_old_rows(spark, scratch, monkeypatch, step):
    target = f"{scratch}/table"
    spark.range(3).write.parquet(target)

    def stop(*_):
        raise KeyboardInterrupt

    real = {name: getattr(versions, name) for name in ("children", "put_new")}
    compute = stop if step == "compute" else lambda: (step == "children" and monkeypatch.setattr(versions, step, stop)) or spark.range(9)
    if step == "put_new":
        monkeypatch.setattr(versions, step, stop)
    if step == "children":  # the folders are listed again once the rows are written
        with pytest.raises(KeyboardInterrupt):
            replace_table(spark, target, lambda: (monkeypatch.setattr(versions, step, stop), spark.range(9).withColumn("d", F.lit(1)))[1], partition_by="d", only_written_partitions=True)
    else:
        with pytest.raises(KeyboardInterrupt):
            replace_table(spark, target, compute)
    for name, function in real.items():
        monkeypatch.setattr(versions, name, function)
    assert ids(spark, target) == [0, 1, 2]
    replace_table(spark, target, lambda: read_current(spark, target).selectExpr("id + 1 AS id"))
    assert ids(spark, target) == [1, 2, 3]


def test_two_rewrites_at_once_both_count(spark, scratch):
    target, calls = f"{scratch}/table", []
    spark.range(3).write.parquet(target)

    def slow():
        rows = read_current(spark, target).selectExpr("id + 1 AS id")
        if not calls:  # another job finishes while this one works
            replace_table(spark, target, lambda: read_current(spark, target).selectExpr("id * 10 AS id"))
        calls.append(1)
        return rows

    replace_table(spark, target, slow)
    assert len(calls) == 2 and ids(spark, target) == [1, 11, 21]


def test_many_partial_rewrites_are_gathered(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "SCANS", 3)
    target = f"{scratch}/table"
    spark.range(40).withColumn("day", F.col("id") % 4).write.partitionBy("day").parquet(target)
    for k in range(8):
        change = lambda: read_current(spark, target).where(f"day = {k % 4}").selectExpr("id + 100 AS id", "day")
        replace_table(spark, target, change, partition_by="day", only_written_partitions=True)
    assert ids(spark, target) == [200 + k for k in range(40)]
    assert len(versions._current(spark, target)[1]) <= 4


def test_a_table_that_begins_as_another_leaves_it_alone(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/table"
    spark.range(6).withColumn("day", F.col("id") % 3).write.parquet(source)
    versions.begin_as(spark, target, source)
    assert ids(spark, target) == list(range(6)) and not glob.glob(f"{target}.versions/*/*.parquet")
    change = lambda: read_current(spark, target).where("day = 1").selectExpr("id * 10 AS id", "day")
    replace_table(spark, target, change, partition_by="day", only_written_partitions=True)
    versions.add_rows(spark, target, spark.range(7, 8).withColumn("day", F.lit(1)), partition_by="day")
    assert ids(spark, target) == [0, 2, 3, 5, 7, 10, 40] and ids(spark, source) == list(range(6))


def test_no_rows_are_appended_to_the_folders_of_another_table(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/table"
    spark.range(3).write.parquet(source)
    versions.begin_as(spark, target, source)
    with pytest.raises(ValueError, match="shares the rows"):
        versions.append_path(spark, target)
    with pytest.raises(ValueError, match="already"):
        versions.begin_as(spark, target, source)


@pytest.mark.parametrize("job", [E.upsert_observations, E.unify_city_names, E.reclassify_categories, E.backfill_missing_hours])
def test_jobs_on_the_stored_table_do_not_copy_it_first(spark, data_dir, monkeypatch, job):
    begun = []
    monkeypatch.setattr(E, "begin_as", lambda spark, path, source: (versions.begin_as(spark, path, source), begun.append(path)))
    job(spark, f"{data_dir}/sf0.001")
    (table,) = begun
    assert not glob.glob(f"{table}/**/*.parquet", recursive=True)
