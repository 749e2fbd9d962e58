"""Hourly weather as a data source: only the places and days asked for are called."""

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meteoflow import entrypoints as E
from meteoflow.schemas import FORECAST_RESPONSES
from meteoflow.sources.hourly import HourlyWeather, answered_hours
from meteoflow.sources.http import Reply

OPTIONS = {"places": "[[10.5, 20.25], [-3.0, 40.0], [10.5, 20.25], [1.0, 1.0]]", "first": "2026-04-01", "last": "2026-04-04"}


def made_up_body(first, last):
    """A made-up answer with short, odd and unreadable values."""
    days = (date.fromisoformat(last) - date.fromisoformat(first)).days + 1
    times = [f"{date.fromisoformat(first) + timedelta(days=d)}T{h:02d}:00" for d in range(days) for h in range(24)]
    hourly = {"time": [*times, times[0], "2026-02-30T00:00", None], "temperature_2m": [1e1, "x", None, " 7.5 ", "1e999"] + [20.5] * (len(times) - 5),
              "precipitation": [None] * len(times), "weathercode": [61.9] * len(times), "windspeed_10m": "none"}
    return json.dumps({"hourly": hourly})


@pytest.fixture()
def calls(spark, scratch):
    class Scripted(HourlyWeather):
        @staticmethod
        def transport(request, timeout):
            params = request["params"]
            with open(os.path.join(scratch, "calls"), "a") as log:
                log.write(json.dumps([params["latitude"], params["start_date"], params["end_date"]]) + "\n")
            return Reply(404, None) if params["latitude"] == "1.0" else Reply(200, made_up_body(params["start_date"], params["end_date"]))

    spark.dataSource.register(Scripted)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    yield lambda: sorted(map(json.loads, open(os.path.join(scratch, "calls")))) if os.path.exists(os.path.join(scratch, "calls")) else []
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_the_source_equals_the_landed_answers(spark, calls):
    got = spark.read.format("hourly_weather").options(**OPTIONS).load()
    now, body = datetime(2026, 4, 5), made_up_body("2026-04-01", "2026-04-04")
    answer = lambda n, lat, lon, status, text: {"response_id": n, "latitude": lat, "longitude": lon, "status": status, "body": text, "requested_at": now}
    rows = [answer(1, 10.5, 20.25, 200, body), answer(2, -3.0, 40.0, 200, body), answer(3, 1.0, 1.0, 404, None)]
    landed = answered_hours(spark.createDataFrame([{f: None for f in FORECAST_RESPONSES.fieldNames()} | r for r in rows], FORECAST_RESPONSES))
    assert got.schema == landed.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, landed.collect()))
    assert landed.count() == 2 * 96
    assert calls() == [["-3.0", "2026-04-01", "2026-04-04"], ["1.0", "2026-04-01", "2026-04-04"], ["10.5", "2026-04-01", "2026-04-04"]]


def test_filters_narrow_the_calls(spark, calls):
    table = spark.read.format("hourly_weather").options(**OPTIONS).load()
    some = table.where("latitude > 5 AND timestamp >= TIMESTAMP_NTZ '2026-04-02 12:00:00' AND timestamp < TIMESTAMP_NTZ '2026-04-03 06:00:00'")
    assert some.count() == 18
    assert calls() == [["10.5", "2026-04-02", "2026-04-03"]]
    assert table.where("latitude = 77").count() == 0
    assert len(calls()) == 1


def test_asking_for_less_equals_filtering(spark, data_dir):
    root = f"{data_dir}/odd"
    whole = E.hourly_weather(spark, root).cache()
    assert whole.count() == whole.select("latitude", "longitude", "timestamp").distinct().count() > 0
    place = whole.select("latitude", "longitude").orderBy("latitude", "longitude").limit(1)
    day = whole.join(place, ["latitude", "longitude"]).agg(F.to_date(F.max("timestamp"))).first()[0]
    asked = E.hourly_weather(spark, root, places=place, first=day, last=day)
    kept = whole.join(place, ["latitude", "longitude"]).where(F.to_date("timestamp") == F.lit(day)).select(*whole.columns)
    assert sorted(map(str, asked.collect())) == sorted(map(str, kept.collect())) != []
