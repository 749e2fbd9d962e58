"""Streaming sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions.ordering import first_per_key, largest_first
from meteoflow.sinks.files import children, exists, is_file, touch
from meteoflow.sinks.work import stage

BATCH_COLUMN = "batch_id"
WHOLE = "_WHOLE"  # marks a folder that holds the whole table


def watchable(spark: SparkSession, path: str) -> str:
    """What Spark's file stream source should watch for `path`.

    A folder is watched as it is, so that folders of partitions in it are understood. A
    single file is named by a glob, as the source takes only folders and globs.
    """
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}" if is_file(spark, path) else path


def read_landed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files landed at `path` with a fixed schema, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watchable(spark, path)).select(*schema.fieldNames())


class KeyedBatchSink:
    """foreachBatch writer of an upserted table kept as one folder per micro-batch.

    Each micro-batch's updated rows go to ``<path>/batch_id=<n>`` with overwrite, so a
    micro-batch replayed after a failure rewrites its own folder and never adds
    copies. ``read_keyed_table`` resolves the newest row of every key. Every
    `whole_every`-th folder holds the whole table as of its micro-batch, so that readers
    never need more than that many folders; older ones can be removed at any time.
    """

    def __init__(self, path: str, keys: Sequence[str], whole_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.whole_every = whole_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        whole = batch_id > 0 and batch_id % self.whole_every == 0
        if whole:
            before = read_keyed_table(batch.sparkSession, self.path, self.keys, batch.schema, before=batch_id)
            both = batch.withColumn("_age", F.lit(0)).unionByName(before.withColumn("_age", F.lit(1)))
            batch = stage(first_per_key(_dealt(both, self.keys), self.keys, ["_age"]).drop("_age"), "whole")
        batch.write.mode("overwrite").parquet(folder)
        if whole:
            touch(batch.sparkSession, f"{folder}/{WHOLE}")


def _dealt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows with each key's in one task.

    Few rows share a key here, so picking among them before a shuffle would only sort whole
    files. Windows take -0.0 for 0.0 and would shuffle again if fractional keys were used.
    """
    types = dict(rows.dtypes)
    return rows.repartition(*([k for k in keys if types[k] not in ("double", "float")] or keys))


def _last_whole(spark: SparkSession, path: str, before: int) -> int:
    """The latest micro-batch below `before` whose folder holds the whole table; 0 if there is none."""
    batches = [int(name.partition("=")[2]) for name in children(spark, path) if name.startswith(f"{BATCH_COLUMN}=")]
    earlier = sorted((n for n in batches if n < before), reverse=True)
    return next((n for n in earlier if exists(spark, f"{path}/{BATCH_COLUMN}={n}/{WHOLE}")), 0)


def read_keyed_table(
    spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, before: int = (1 << 63) - 1
) -> DataFrame:
    """The table behind a KeyedBatchSink: per key, the row of the latest micro-batch (below `before`)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    rows = rows.where((F.col(BATCH_COLUMN) >= _last_whole(spark, path, before)) & (F.col(BATCH_COLUMN) < before))
    newest = first_per_key(_dealt(rows, keys), list(keys), [largest_first(F.col(BATCH_COLUMN))])
    return newest.select(*schema.fieldNames())


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to process everything landed."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
