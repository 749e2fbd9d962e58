"""Small file-system helpers over the Hadoop FileSystem of the session (works for HDFS, S3A, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished its job commit (the _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, oldest first; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [s.getPath().getName() for s in sorted(found, key=lambda s: (s.getModificationTime(), s.getPath().getName()))]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def put_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file in one step; False, and nothing changes, if there is one of that name."""
    fs, hpath = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(hpath) and fs.rename(draft, hpath):
        return True
    fs.delete(draft, False)
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
