"""Planning, geocoding and flattening rules on small landed responses built here."""

import json
from datetime import date, datetime, timezone

from meteoflow.operators.forecast import flatten_hourly, response_completeness
from meteoflow.operators.geocoding import geocode_locations, refresh_location_cache, resolved_entries
from meteoflow.operators.planning import geocode_cache_misses, hourly_request_params, plan_requests
from meteoflow.operators.runs import skipped_cities
from meteoflow.schemas import FORECAST_RESPONSES, GEOCODE_RESPONSES, KNOWN_LOCATIONS, RUN_SPECS
from meteoflow.vocab import DEFAULT_CITIES

T0 = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)


def specs(spark, rows):
    return spark.createDataFrame([(i + 1, c, d, date(2026, 4, 10), False, T0) for i, (c, d) in enumerate(rows)], RUN_SPECS)


def test_plan_requests_splits_strips_and_keeps_repeats(spark):
    out = plan_requests(specs(spark, [(" A,\tB,,A,  C　", None)])).orderBy("position").collect()
    assert [(r.position, r.city) for r in out] == [(0, "A"), (1, "B"), (2, ""), (3, "A"), (4, "C")]
    assert {(r.start_date, r.end_date) for r in out} == {(date(2026, 4, 3), date(2026, 4, 10))}


def test_plan_requests_defaults_and_negative_days(spark):
    out = plan_requests(specs(spark, [(None, 0), ("", -2)])).orderBy("run_id", "position").collect()
    assert [r.city for r in out if r.run_id == 1] == DEFAULT_CITIES
    assert [r.city for r in out if r.run_id == 2] == DEFAULT_CITIES
    assert {(r.run_id, r.start_date) for r in out} == {(1, date(2026, 4, 10)), (2, date(2026, 4, 12))}


def geo(spark, rows):
    """Landed geocoding responses from (response_id, position, status, body) tuples of run 1."""
    return spark.createDataFrame(
        [(rid, 1, pos, f"q{pos}", T0, status, 1, body, None) for rid, pos, status, body in rows], GEOCODE_RESPONSES
    )


def hit(**fields):
    return json.dumps({"results": [fields, {"name": "Second", "latitude": 9, "longitude": 9}]})


def test_geocode_locations_first_hit_and_country_rules(spark):
    df = geo(spark, [
        (1, 0, 200, hit(id=7, name="Alpha", latitude=1.5, longitude=2.5, country="Xland")),
        (2, 1, 200, hit(id=8, name="Beta", latitude=1, longitude=2)),
        (3, 2, 200, hit(id=9, name="Gamma", latitude=1, longitude=2, country=None)),
        (4, 3, 200, json.dumps({"results": []})),
        (5, 4, 200, json.dumps({})),
        (6, 5, 404, None),
        (7, 6, 200, hit(id=10, name="Delta", longitude=2)),
        (8, 7, 200, "not json"),
        (9, 8, 200, json.dumps({"results": [{"id": 11, "name": "Eps", "latitude": 3, "longitude": 4}, "junk"]})),
        (10, 9, 200, json.dumps({"results": ["junk", {"id": 12, "name": "Zeta", "latitude": 3, "longitude": 4}]})),
        (1, 0, 200, hit(id=7, name="Alpha", latitude=1.5, longitude=2.5, country="Xland")),
    ])
    got = {r.response_id: (r.location_id, r.city, r.country, r.latitude, r.longitude) for r in geocode_locations(df).collect()}
    assert got == {
        1: (7, "Alpha", "Xland", 1.5, 2.5), 2: (8, "Beta", "unknown", 1.0, 2.0), 3: (9, "Gamma", None, 1.0, 2.0),
        9: (11, "Eps", "unknown", 3.0, 4.0),
    }


def test_resolved_entry_takes_largest_response(spark):
    df = geo(spark, [(1, 0, 200, hit(id=1, name="Old", latitude=1, longitude=1)), (2, 0, 200, hit(id=2, name="New", latitude=2, longitude=2))])
    assert [r.city for r in resolved_entries(geocode_locations(df)).collect()] == ["New"]


def test_hourly_request_params(spark):
    plan = plan_requests(specs(spark, [("Alpha", 2)]))
    resolved = resolved_entries(geocode_locations(geo(spark, [(1, 0, 200, hit(id=1, name="Alpha", latitude=1, longitude=2))])))
    row = hourly_request_params(plan, resolved).first()
    assert (row.start_date, row.end_date, row.timezone, row.timeformat) == ("2026-04-08", "2026-04-10", "auto", "iso8601")
    assert row.hourly == "temperature_2m,relative_humidity_2m,precipitation,windspeed_10m,weathercode,apparent_temperature"


def forecast(spark, rows):
    return spark.createDataFrame(
        [(rid, 1, pos, 1.0, 2.0, date(2026, 1, 10), date(2026, 1, 10), T0, status, 1, body, None) for rid, pos, status, body in rows],
        FORECAST_RESPONSES,
    )


RAGGED = (
    '{"hourly": {"time": ["2024-01-10T00:00", "2024-01-10T01:00"], '
    '"temperature_2m": [30.0, 31.0, 32.0], "relative_humidity_2m": [60], '
    '"precipitation": [null, "n/a"], "weathercode": [0, 61], "apparent_temperature": [33.0, 41.0]}}'
)


def test_flatten_ragged_body(spark):
    resolved = resolved_entries(geocode_locations(geo(spark, [(1, 0, 200, hit(id=1, name="A", latitude=1, longitude=2, country="X"))])))
    fc = forecast(spark, [(10, 0, 200, RAGGED), (10, 0, 200, RAGGED), (11, 0, 200, '{"hourly": {"time": []}}'), (12, 0, 200, '{"x": 1}')])
    rows = flatten_hourly(fc, resolved).orderBy("hour_index").collect()
    assert [(r.hour_index, r.timestamp) for r in rows] == [(0, "2024-01-10T00:00"), (1, "2024-01-10T01:00")]
    assert [r.temperature_2m for r in rows] == ["30.0", "31.0"]
    assert [r.relative_humidity_2m for r in rows] == ["60", None]
    assert [r.precipitation for r in rows] == [None, "n/a"]
    assert [r.windspeed_10m for r in rows] == [None, None]
    assert {(r.city, r.country) for r in rows} == {("A", "X")}


def test_response_completeness(spark):
    fc = forecast(spark, [(10, 0, 200, RAGGED), (11, 1, 200, '{"x": 1}'), (12, 2, 500, None)])
    got = {r.response_id: (r.time_count, r.expected_hours, r.short_vars, r.long_vars, r.bad_times) for r in response_completeness(fc).collect()}
    assert got == {10: (2, 24, 2, 1, 0), 11: (0, 24, 6, 0, 0)}


def test_skipped_reasons(spark):
    plan = plan_requests(specs(spark, [("a,b,c,d,e,f,g,h,i,j", None)]))
    g = geo(spark, [
        (2, 1, 500, None),
        (3, 2, 200, json.dumps({"results": []})),
        (4, 3, 200, hit(name="D", longitude=1)),
        (5, 4, 200, "not json"),
        (6, 5, 200, hit(name="F", latitude=1, longitude=1)),
        (7, 6, 200, hit(name="G", latitude=1, longitude=1)),
        (8, 7, 200, hit(name="H", latitude=1, longitude=1)),
        (9, 8, 200, hit(name="I", latitude=1, longitude=1)),
        (10, 9, 200, hit(name="J", latitude=1, longitude=1)),
    ])
    f = forecast(spark, [(20, 5, 429, None), (21, 6, 200, '{"hourly": null}'), (22, 7, 200, '{"hourly": {"time": []}}'), (23, 8, 200, RAGGED)])
    got = {r.position: r.reason for r in skipped_cities(plan, g, f).collect()}
    assert got == {0: "no_response", 1: "geocode_failed", 2: "no_results", 3: "bad_hit", 4: "bad_hit",
                   5: "forecast_failed", 6: "no_hourly", 7: "empty_time"}


def test_cache_misses_and_refresh(spark):
    plan = plan_requests(specs(spark, [("Alpha, beta,,Gamma", None)]))
    known = spark.createDataFrame(
        [(1, " Alpha ", "Alpha", "X", 1.0, 1.0, datetime(2026, 1, 1, tzinfo=timezone.utc)),
         (2, "Beta", "Beta", "X", 2.0, 2.0, datetime(2026, 1, 1, tzinfo=timezone.utc))], KNOWN_LOCATIONS)
    misses = {r.city for r in geocode_cache_misses(plan, known).collect()}
    assert misses == {"beta", "Gamma"}
    g = spark.createDataFrame(
        [(1, 1, 0, "Alpha", datetime(2026, 4, 1, tzinfo=timezone.utc), 200, 1, hit(id=5, name="Alpha", latitude=1.1, longitude=1.0), None)],
        GEOCODE_RESPONSES)
    cache = {r.query: (r.location_id, r.latitude) for r in refresh_location_cache(known, g).collect()}
    assert cache == {"Alpha": (5, 1.1), "Beta": (2, 2.0)}


def test_request_parameters_for_both_services(spark):
    from meteoflow.operators.planning import forecast_requests, geocode_requests
    from meteoflow.vocab import FORECAST_URL, GEOCODING_URL

    plan = plan_requests(specs(spark, [("Alpha", 2)]))
    geo_call = geocode_requests(plan).first()
    assert geo_call.url == GEOCODING_URL
    assert geo_call.params == {"name": "Alpha", "count": "1", "language": "en", "format": "json"}
    resolved = resolved_entries(geocode_locations(geo(spark, [(1, 0, 200, hit(id=1, name="Alpha", latitude=1.5, longitude=-2.25))])))
    fc_call = forecast_requests(hourly_request_params(plan, resolved)).first()
    assert fc_call.url == FORECAST_URL
    assert fc_call.params == {
        "latitude": "1.5", "longitude": "-2.25",
        "hourly": "temperature_2m,relative_humidity_2m,precipitation,windspeed_10m,weathercode,apparent_temperature",
        "start_date": "2026-04-08", "end_date": "2026-04-10", "timezone": "auto", "timeformat": "iso8601",
    }
