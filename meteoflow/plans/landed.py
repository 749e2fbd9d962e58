"""Landed inputs of the load jobs, derived from the landed response and record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.dedup import latest_observations
from meteoflow.operators.forecast import flatten_hourly
from meteoflow.operators.geocoding import geocode_locations, resolved_entries
from meteoflow.operators.ingest import ingest_cities
from meteoflow.operators.transform import transform_observations
from meteoflow.schemas import PLACE_HOUR
from meteoflow.sources.tables import Warehouse


def resolved_places(wh: Warehouse) -> DataFrame:
    """One resolved place per plan entry (largest resolving response_id)."""
    return resolved_entries(geocode_locations(wh.geocode_responses()))


def landed_records(wh: Warehouse) -> DataFrame:
    """Every run's raw hourly records: flattened forecast bodies plus flat raw records."""
    flattened = flatten_hourly(wh.forecast_responses(), resolved_places(wh))
    return ingest_cities(flattened, wh.raw_hourly())


def run_rows(run_specs: DataFrame, records: DataFrame, *, dry_run: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transformed rows of the runs with the given dry_run flag, each stamped with its run's started_at."""
    runs = run_specs.where(F.col("dry_run") == F.lit(dry_run)).select("run_id", "started_at")
    tagged = records.join(runs, "run_id")
    return transform_observations(tagged, F.col("started_at"), keep=keep)


def hourly_weather_load(run_specs: DataFrame, records: DataFrame) -> DataFrame:
    """The rows a replay of every non-dry run appends to the stored table."""
    return run_rows(run_specs, records, dry_run=False)


def missing_hours(observations: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed rows (as a load would append them) for hours that are stored without a temperature or not at all.

    One row per place and hour, the newest run's.
    """
    known = observations.where(F.col("temperature_c").isNotNull()).select(*PLACE_HOUR)
    return latest_observations(landed.where(F.col("temperature_c").isNotNull()).join(known, PLACE_HOUR, "left_anti"))


def dry_run_preview(run_specs: DataFrame, records: DataFrame) -> DataFrame:
    """The rows each dry run would have appended, with its run_id, for the CSV preview."""
    return run_rows(run_specs, records, dry_run=True, keep=("run_id",))
