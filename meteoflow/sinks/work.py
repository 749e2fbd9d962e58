"""The folder that the whole cluster shares, for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables; also readies Spark's checkpoints.

    Taken from the session's ``spark.checkpoint.dir``. Only a local-mode session with
    no setting gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder is invisible to other executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the whole cluster")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="meteoflow-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write a result once as Parquet in the shared work folder and read it back.

    What follows starts from the written table, so a lost executor never repeats the
    work before it, and the result can be used several times.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
