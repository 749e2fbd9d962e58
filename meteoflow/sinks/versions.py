"""Tables that are rewritten while others read them.

A rewrite writes its rows to a new folder in ``<table>.versions`` and then publishes
them with one small file, named by the version's number, that lists the folders the table
is read from. Readers take the highest number, so they see the old or the new rows at
every moment, whenever a rewrite stops. A number can be published only once: if two jobs
rewrite a table together, the later one starts over from the other's result.

A version may replace some partitions only. The others stay where they are, and the file
says which partitions of the older folders no longer count. A version may also only add
rows, in a folder of their own. Rows appended without a new version go to the newest folder;
don't append such rows while the table is being rewritten. Folders that the newest
version doesn't list can be removed once nobody reads them any more.

A table can also begin as another one is, by listing that one's folders. They are only
read: what is written later goes to folders of its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.sinks.files import children, exists, put_new, read_text, remove_own

WRITE = "version_write"  # the made-up partition that tells the folders of single writes apart
SCANS = 16  # a version that takes more scans than this is written whole by the next rewrite


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}.versions"


def _current(spark: SparkSession, path: str) -> tuple[int, list[dict]]:
    """Number of the newest version, 0 for a table never rewritten, and the folders it is read from."""
    numbers = [int(name) for name in children(spark, _versions(path)) if name.isdigit()]
    if numbers:
        return max(numbers), json.loads(read_text(spark, f"{_versions(path)}/{max(numbers)}"))
    return 0, [{"folder": path.rstrip("/"), "by": None, "without": []}] if exists(spark, path) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_current(spark, path)[1])


def append_path(spark: SparkSession, path: str) -> str:
    """The folder that rows appended to the table belong in."""
    folders = _current(spark, path)[1]
    if folders and folders[-1].get("shared"):
        raise ValueError(f"{path} still shares the rows of another table; add rows as a new version")
    return folders[-1]["folder"] if folders else path


def begin_as(spark: SparkSession, path: str, source: str) -> None:
    """Begin a new table with the rows that the table at `source` holds, without copying them.

    Neither rewrites nor new versions of one table show in the other. Keep the source's
    folders, and append no rows to them without a new version, while this table lists them.
    """
    folders = [part | {"shared": True} for part in _current(spark, source)[1]]
    if table_exists(spark, path) or not put_new(spark, f"{_versions(path)}/1", json.dumps(folders)):
        raise ValueError(f"there is a table at {path} already")


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest version of a Parquet table; partitions replaced since a folder was written are never listed."""
    found = []
    for (base, by, without), folders in _scans(_current(spark, path)[1] or [{"folder": path, "by": None, "without": []}]).items():
        reader = spark.read.schema(schema) if schema else spark.read
        rows = (reader.option("basePath", base) if base else reader).parquet(*folders).drop(WRITE)
        if without:
            rows = rows.where(~F.coalesce(F.col(by).cast("string"), F.lit("")).isin(*without))
        found.append(rows)
    return reduce(DataFrame.unionByName, found)


def _new_folder(path: str) -> str:
    """A folder for one write; named like a partition, so that one scan can read many of them."""
    return f"{_versions(path)}/{WRITE}=rows-{uuid.uuid4().hex}"


def _scans(parts: list[dict]) -> dict[tuple, list[str]]:
    """The folders of a version that one scan can read: written under one parent, with the same partitions left out."""
    scans: dict[tuple, list[str]] = {}
    for part in parts:
        parent, _, name = part["folder"].rpartition("/")
        base = parent if name.startswith(f"{WRITE}=") else None
        scans.setdefault((base, part["by"], tuple(part["without"])), []).append(part["folder"])
    return scans


def replace_table(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    *,
    partition_by: str | None = None,
    only_written_partitions: bool = False,
) -> None:
    """Replace a table with a result computed from it, all at once.

    `compute` reads the table and returns its new rows; it is called again if another job
    published a version in the meantime. With `only_written_partitions`, partitions that
    the result doesn't hold stay as they are, and an empty result changes nothing.
    """
    if only_written_partitions and len(_scans(_current(spark, path)[1])) > SCANS:
        replace_table(spark, path, lambda: read_current(spark, path), partition_by=partition_by)
    while True:
        number, before = _current(spark, path)
        folder = _new_folder(path)
        rows = compute()
        if partition_by:  # few files for each partition of the table
            rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
        else:
            rows.write.parquet(folder)
        folders = [{"folder": folder, "by": partition_by, "without": []}]
        if only_written_partitions:
            written = [name.partition("=")[2] for name in children(spark, folder) if name.startswith(f"{partition_by}=")]
            if not written:
                remove_own(spark, folder)
                return
            folders = [part | {"by": partition_by, "without": sorted({*part["without"], *written})} for part in before] + folders
        if put_new(spark, f"{_versions(path)}/{number + 1}", json.dumps(folders)):
            return
        remove_own(spark, folder)


def add_rows(spark: SparkSession, path: str, rows: DataFrame, *, partition_by: str) -> None:
    """Append rows to a table so that readers see all of them or, if the job stops, none."""
    folder = _new_folder(path)
    rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
    if not any(name.startswith(f"{partition_by}=") for name in children(spark, folder)):
        return remove_own(spark, folder)
    added = {"folder": folder, "by": partition_by, "without": []}
    published = False
    while not published:
        number, before = _current(spark, path)
        published = put_new(spark, f"{_versions(path)}/{number + 1}", json.dumps(before + [added]))


def replace_set(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Replace several tables, kept under one path by name, all at once; the last set to be written counts."""
    folder = _new_folder(path)
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
    published = False
    while not published:
        published = put_new(spark, f"{_versions(path)}/{_current(spark, path)[0] + 1}", json.dumps([{"folder": folder, "by": None, "without": []}]))


def read_set(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that `replace_set` wrote last, by name."""
    folder = append_path(spark, path)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in children(spark, folder)}


def changed_partitions(before: DataFrame, changed: DataFrame, partition_by: str) -> DataFrame:
    """The rows of `before` in partitions that hold any of the rows `changed`; their number is bounded by the partitions."""
    values: Sequence = [row[0] for row in changed.select(partition_by).distinct().collect()]
    return before.where(F.col(partition_by).isin(values)) if values else before.where(F.lit(False))
