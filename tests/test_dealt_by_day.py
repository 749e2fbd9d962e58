"""Rows dealt over tasks by city and day: one shuffle, and every value as stored."""

import math
import re
from datetime import date, datetime, timezone

import pytest

from meteoflow.operators import climate, dedup, history, reports, spells
from meteoflow.schemas import OBSERVATION_COLUMNS, OBSERVATIONS, PLACE_HOUR
from meteoflow.sources.tables import Warehouse
from meteoflow.streaming import jobs
from meteoflow.streaming.sources import KeyedBatchSink, read_keyed_table, run_available
from tests.test_maintained_events import table
from tests.test_plans import plan

WHEN = datetime(2026, 3, 1, 5)
LOADED = datetime(2026, 3, 2, tzinfo=timezone.utc)
ROW = {
    "city": "A", "country": "X", "latitude": 1.0, "longitude": 2.0, "timestamp": WHEN, "date": WHEN.date(), "hour_of_day": 5,
    "temperature_c": 20.0, "apparent_temperature_c": 20.0, "feels_like_delta": 0.0, "relative_humidity_pct": 50.0,
    "precipitation": 0.0, "windspeed_kmh": 1.0, "wmo_weather_code": 0, "weather_description": "Clear sky",
    "heat_index_category": "comfortable", "wind_category": "calm", "is_rainy_hour": False, "ingested_at": LOADED,
}


def test_values_that_do_not_follow_from_the_others_are_kept(spark):
    odd = [{"date": date(2020, 1, 1)}, {"hour_of_day": None}, {"wind_category": None}, {"is_rainy_hour": True}, {"feels_like_delta": float("nan")}]
    rows = [ROW | {"city": str(n)} | change for n, change in enumerate([{}, {"feels_like_delta": -0.0}, *odd])]
    got = dedup.latest_observations(table(spark, OBSERVATIONS, rows)).orderBy("city").collect()
    utc = [tuple(row[c] for c in OBSERVATION_COLUMNS[:-1]) for row in rows]
    assert [str(tuple(r)[:-1]) for r in got] == [str(row) for row in utc]
    assert math.copysign(1, got[1].feels_like_delta) == -1


def test_ties_among_needed_columns_are_settled_as_among_all(spark):
    rows = [ROW | {"apparent_temperature_c": a, "country": c, "wind_category": w} for a, c, w in ((1.0, "Y", "a"), (3.0, "X", "b"), (2.0, "X", "c"), (2.0, "X", None))]
    observations = table(spark, OBSERVATIONS, rows)
    assert dedup.latest_observations(observations, ["apparent_temperature_c"]).first().apparent_temperature_c == 2.0
    whole = dedup.latest_observations(observations).first()
    assert (whole.apparent_temperature_c, whole.wind_category) == (2.0, None)


@pytest.mark.parametrize("job", [
    dedup.latest_observations, lambda rows: history.replay_difference(rows, rows.where("is_rainy_hour")),
])
def test_stored_rows_are_shuffled_once_and_not_sorted_before(spark, data_dir, job):
    text = plan(job(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    assert text.count("Exchange ") == 1 and "Sort" not in text.partition("Exchange ")[2]


@pytest.mark.parametrize("job", [
    reports.monthly_summary, reports.rainy_streaks, spells.heat_streak_history, climate.climate_rollup, spells.wettest_day_window,
])
def test_a_session_with_few_shuffle_partitions_still_deals_rows_into_many_parts(spark, data_dir, job):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < dedup.PARTS
    text = plan(job(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    assert re.search(rf"hashpartitioning\(city#\d+, day#\d+, {dedup.PARTS}\)", text)


def test_a_session_with_many_shuffle_partitions_does_not_sort_files_before_the_shuffle(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3 * dedup.PARTS)
    text = plan(climate.climate_rollup(Warehouse(session, f"{data_dir}/sf0.001").observations()))
    assert re.search(rf"hashpartitioning\(city#\d+, day#\d+, {dedup.PARTS}\)", text)


@pytest.mark.parametrize("job", [reports.rainy_streaks, spells.heat_streak_history])
def test_hours_of_a_place_are_dealt_into_many_parts_once(spark, data_dir, job):
    text = plan(job(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    assert re.search(rf"hashpartitioning\(city#\d+, {dedup.PARTS}\)", text)
    assert text.count("Exchange ") == 2  # of stored rows, and of the hours picked from them


def test_blocks_of_hours_are_dealt_into_many_parts(spark, data_dir):
    text = plan(spells.wettest_day_window(Warehouse(spark, f"{data_dir}/sf0.001").observations()))
    assert re.search(rf"hashpartitioning\(city#\d+, block#\d+L?, {dedup.PARTS}\)", text)


@pytest.mark.parametrize("start", [jobs.start_latest_observations, jobs.start_rain_hours])
def test_streamed_rows_are_shuffled_once_and_not_sorted_before(spark, data_dir, scratch, monkeypatch, start):
    plans = []
    monkeypatch.setattr(jobs, "_start_keyed", lambda rows, *_: plans.append(plan(rows)))
    start(spark, f"{data_dir}/sf0.001/observations.parquet", f"{scratch}/table", f"{scratch}/checkpoint")
    assert plans[0].count("Exchange ") == 1 and "Sort" not in plans[0].partition("Exchange ")[2]


def test_a_maintained_table_is_read_with_one_shuffle_and_no_sort_before(spark, data_dir, scratch):
    rows = Warehouse(spark, f"{data_dir}/sf0.001").observations()
    KeyedBatchSink(f"{scratch}/table", PLACE_HOUR)(dedup.latest_observations(rows), 0)
    text = plan(read_keyed_table(spark, f"{scratch}/table", PLACE_HOUR, OBSERVATIONS))
    assert text.count("Exchange ") == 1 and "Sort" not in text.partition("Exchange ")[2]


def test_zeros_of_either_sign_are_one_place(spark, scratch):
    table(spark, OBSERVATIONS, [ROW | {"latitude": zero, "temperature_c": t} for zero, t in ((0.0, 1.0), (-0.0, 2.0))]).repartition(2).write.parquet(f"{scratch}/rows")
    run_available(jobs.start_latest_observations(spark, f"{scratch}/rows", f"{scratch}/table", f"{scratch}/checkpoint"))
    assert [r.temperature_c for r in read_keyed_table(spark, f"{scratch}/table", PLACE_HOUR, OBSERVATIONS).collect()] == [1.0]
