"""Load what has landed, then refresh all reports from that one state of the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import reports
from meteoflow.operators.quality import duplicate_keys
from meteoflow.plans.load import load_observations
from meteoflow.sinks.versions import read_set, replace_set
from meteoflow.sources.tables import read_stored_or_empty


def refresh_reports(observations: DataFrame, reports_path: str) -> DataFrame:
    """Write seven reports on one state of the table and switch readers to all of them together.

    The daily summary ends on the newest stored date. Read the reports with
    `meteoflow.sinks.versions.read_set`. Returns one row per report: its name, its number
    of rows and the newest load instant it covers (null for an empty table).
    """
    spark = observations.sparkSession
    newest = observations.agg(F.max("date").alias("date"), F.unix_micros(F.max("ingested_at")).alias("loaded_until")).first()
    loaded_until = F.timestamp_micros(F.lit(newest.loaded_until).cast("bigint")).alias("loaded_until")
    replace_set(
        spark,
        reports_path,
        {
            "daily_summary": reports.daily_summary(observations, newest.date),
            "hottest_hours": reports.hottest_hours(observations),
            "heat_distribution": reports.heat_distribution(observations),
            "hourly_profile": reports.hourly_profile(observations),
            "rainfall_ranking": reports.rainfall_ranking(observations),
            "condition_frequency": reports.condition_frequency(observations),
            "duplicate_keys": duplicate_keys(observations),
        },
    )
    written = read_set(spark, reports_path)
    sizes = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows", loaded_until) for name, rows in written.items()]
    return reduce(DataFrame.unionByName, sizes)


def load_and_report(spark: SparkSession, landed_root: str, table_path: str, log_path: str, reports_path: str) -> DataFrame:
    """Append every landed run that isn't loaded yet, then refresh the reports; safe to repeat after a stop."""
    load_observations(spark, landed_root, table_path, log_path)
    return refresh_reports(read_stored_or_empty(spark, table_path), reports_path)
