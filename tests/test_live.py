"""The live load end to end against a scripted transport (no sockets)."""

import json
import os
import uuid
from datetime import date, datetime, timedelta

import pytest
from meteoflow.operators.forecast import flatten_hourly
from meteoflow.operators.geocoding import geocode_locations, refresh_location_cache
from meteoflow.operators.planning import plan_requests
from meteoflow.operators.runs import load_watermarks
from meteoflow.plans.live import NothingFetched, run_live, run_spec
from meteoflow.sources.http import Reply
from meteoflow.sources.tables import scan_observations

# Places and readings below are made up for the test.
PLACES = {"Alpha": (10.5, 20.25, "Xland"), "Beta": (-3.0, 40.0, None)}


class ScriptedServices:
    """Answers geocoding calls from PLACES and forecast calls with 24 made-up hours per day."""

    def __call__(self, request, timeout):
        params = request["params"]
        if "name" in params:
            place = PLACES.get(params["name"])
            if place is None:
                return Reply(200, json.dumps({"results": []}))
            lat, lon, country = place
            return Reply(200, json.dumps({"results": [{"id": 1, "name": params["name"], "latitude": lat, "longitude": lon, "country": country}]}))
        start, end = date.fromisoformat(params["start_date"]), date.fromisoformat(params["end_date"])
        days = (end - start).days + 1
        times = [f"{start + timedelta(days=d)}T{h:02d}:00" for d in range(days) for h in range(24)]
        n = len(times)
        hourly = {"time": times, "temperature_2m": [20.5] * n, "relative_humidity_2m": [50] * n,
                  "precipitation": [0.2] * n, "windspeed_10m": [12.0] * n, "weathercode": [61] * n,
                  "apparent_temperature": [21.0] * n}
        return Reply(200, json.dumps({"hourly": hourly}))


def test_later_runs_use_the_cache_and_fetch_only_new_days(spark, scratch):
    calls = f"{scratch}/calls"
    os.mkdir(calls)

    class Noting(ScriptedServices):
        def __call__(self, request, timeout):
            with open(f"{calls}/{uuid.uuid4().hex}", "w") as file:
                json.dump(dict(request["params"]), file)
            return super().__call__(request, timeout)

    def load(run_id, day):
        before = set(os.listdir(calls))
        report = run_live(spark, run_spec(spark, run_id, "Alpha,Beta" if run_id > 1 else "Alpha", 2, as_of=date(2026, 4, day)), f"{scratch}/landing",
                          f"{scratch}/observations", f"{scratch}/log", transport=Noting(), sleep=lambda s: None)
        made = [json.load(open(f"{calls}/{name}")) for name in set(os.listdir(calls)) - before]
        return report, sorted(c["name"] for c in made if "name" in c), {c["latitude"]: c["start_date"] for c in made if "name" not in c}

    assert load(1, 3)[1:] == (["Alpha"], {"10.5": "2026-04-01"})
    report, names, starts = load(2, 4)
    assert names == ["Beta"] and starts == {"10.5": "2026-04-03", "-3.0": "2026-04-02"}
    assert [(r.rows_fetched, r.rows_transformed, r.table_rows_after) for r in report.summary.collect()] == [(48 + 72, 24 + 72, 72 + 96)]
    stored = scan_observations(spark, f"{scratch}/observations")
    assert stored.count() == stored.select("city", "timestamp").distinct().count() == 72 + 96
    # A place stored beyond the run's window needs no call; the run hasn't failed.
    assert load(3, 2)[1:] == ([], {}) and stored.count() == 168


def test_a_restart_makes_only_the_missing_calls(spark, scratch):
    class NoForecasts(ScriptedServices):
        def __call__(self, request, timeout):
            if "name" not in request["params"]:
                raise RuntimeError("a made-up crash of the executor's Python")
            return super().__call__(request, timeout)

    class OnlyForecasts(ScriptedServices):
        def __call__(self, request, timeout):
            assert "name" not in request["params"], "geocoded twice"
            return super().__call__(request, timeout)

    specs = run_spec(spark, 1, "Alpha,Beta", 1, as_of=date(2026, 4, 2))
    run = lambda transport: run_live(spark, specs, f"{scratch}/landing", f"{scratch}/observations", f"{scratch}/log", transport=transport, sleep=lambda s: None)
    with pytest.raises(Exception, match="made-up crash"):
        run(NoForecasts())
    run(OnlyForecasts())
    assert scan_observations(spark, f"{scratch}/observations").count() == 96


def test_live_batch_without_any_data_fails(spark, scratch):
    specs = run_spec(spark, 7, "Nowhere", 1, as_of=date(2026, 4, 2))
    with pytest.raises(NothingFetched):
        run_live(spark, specs, f"{scratch}/landing", f"{scratch}/observations", f"{scratch}/log",
                 transport=ScriptedServices(), sleep=lambda s: None)
