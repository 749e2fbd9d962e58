"""Read the job's tables with their fixed schemas.

A table lives under a root folder as ``<root>/<name>.parquet`` (a file or a folder of
part files, optionally partitioned). Schemas are applied, never inferred, so a landed
file that lacks a column yields nulls for it and types never drift between loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.schemas import OBSERVATION_COLUMNS, RAW_COLUMNS, TABLES
from meteoflow.sinks.versions import read_current, table_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the job's tables from `root` with its fixed schema, in schema order."""
    schema = TABLES[name]
    df = read_current(spark, table_path(root, name), schema)
    return df.select(*schema.fieldNames())


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw hourly records with the fixed raw schema; values stay exactly as landed."""
    return spark.read.schema(TABLES["raw_hourly"]).parquet(path).select(*RAW_COLUMNS)


def scan_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored observations table in stored column order.

    A table written partitioned by date has ``date`` last on disk; the projection puts
    it back. Filters on ``date`` become partition filters.
    """
    return read_current(spark, path, TABLES["observations"]).select(*OBSERVATION_COLUMNS)


def read_stored_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The stored observations at `path`, or an empty table with the stored schema if none was written."""
    if table_exists(spark, path):
        return scan_observations(spark, path)
    return spark.createDataFrame([], TABLES["observations"]).select(*OBSERVATION_COLUMNS)


class Warehouse:
    """The job's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def run_specs(self) -> DataFrame:
        return read_table(self.spark, self.root, "run_specs")

    def geocode_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "geocode_responses")

    def forecast_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "forecast_responses")

    def raw_hourly(self) -> DataFrame:
        return read_raw_records(self.spark, self.path("raw_hourly"))

    def observations(self) -> DataFrame:
        return scan_observations(self.spark, self.path("observations"))

    def known_locations(self) -> DataFrame:
        return read_table(self.spark, self.root, "known_locations")

    def load_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "load_log")
