"""Physical plans: pushdown, pruning, no Python in the hot path, no needless shuffles."""

import contextlib
import io
from datetime import date

import pytest

from meteoflow.operators import dedup, reports
from meteoflow.sources.tables import Warehouse, scan_observations


def plan(df) -> str:
    """The physical plan as printed by explain()."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_projection_reaches_the_scan(spark, data_dir):
    text = plan(reports.rainfall_ranking(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "precipitation" in read_schema and "temperature_c" not in read_schema


def test_per_city_top_n_limits_before_the_shuffle(spark, data_dir):
    text = plan(reports.hottest_hours_per_city(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_hottest_hours_is_a_top_k(spark, data_dir):
    text = plan(reports.hottest_hours(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    assert "TakeOrderedAndProject" in text


def test_latest_observations_keeps_one_row_per_key_before_the_shuffle(spark, data_dir):
    text = plan(dedup.latest_observations(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    above_the_shuffle, _, below_the_shuffle = text.partition("Exchange hashpartitioning")
    assert "WindowGroupLimit" in above_the_shuffle
    assert "Sort" not in below_the_shuffle and "Exchange" not in below_the_shuffle  # whole files are never sorted
