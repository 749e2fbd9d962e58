"""Silences, rain spells and joined loads kept by streams that stop and start again, and stored percentiles."""

from datetime import date, datetime, timedelta, timezone

import pytest

from meteoflow.operators.dedup import latest_observations
from meteoflow.operators.spells import rain_spells
from meteoflow.plans.percentiles import add_to_summaries, percentile_history, temperature_summaries
from meteoflow.schemas import (
    FORECAST_RESPONSES,
    GEOCODE_RESPONSES,
    JOINED_LOADS,
    OBSERVATIONS,
    PLACE,
    PLACE_HOUR,
    RAIN_HOURS,
    SILENCES,
    TEMPERATURE_SUMMARIES,
)
from meteoflow.sinks.versions import read_current
from meteoflow.streaming import jobs
from meteoflow.streaming.silence import news_of
from meteoflow.streaming.sources import read_keyed_table, run_available
from tests.compare import normalized


def table(spark, schema, rows):
    """Rows given as dicts; all other columns are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def day(n, hour=0):
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(days=n, hours=hour)


def seen(city, loaded, hour):
    """A row of `city` loaded on day `loaded` for the hour numbered `hour`."""
    return {"city": city, "latitude": 1.0, "longitude": 2.0, "ingested_at": day(loaded), "timestamp": datetime(2026, 3, 1) + timedelta(hours=hour)}


def silent(spark, path):
    rows = read_keyed_table(spark, path, [*PLACE, "silent_since"], SILENCES).where("silent")
    days = rows.selectExpr("city", "datediff(silent_since, '2026-03-01') AS a", "datediff(resumed_at, '2026-03-01') AS b")
    return sorted(tuple(r) for r in days.collect())


def test_a_silence_is_raised_ended_and_corrected(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"

    def bring(*rows):
        table(spark, OBSERVATIONS, rows).coalesce(1).write.mode("append").parquet(landing)
        run_available(jobs.start_silence_alerts(spark, landing, out, ck))
        return silent(spark, out)

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        assert bring(seen("A", 0, 5), seen("B", 0, 5), seen("B", 7, 6)) == []  # exactly 7 days is no silence
        assert bring(seen("B", 8, 7)) == [("A", 0, None)]
        assert bring(seen("A", 9, 5), seen("B", 9, 8)) == [("A", 0, None)]  # a load without a later hour is no news
        assert bring(seen("A", 10, 9), seen("A", 10, 9)) == [("A", 0, 10)]
        assert bring(seen("A", 4, 6)) == []  # a late row shows that the place wasn't silent
        assert bring(seen("B", 30, 9)) == [("A", 10, None), ("B", 9, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_loads_with_a_later_hour_are_news():
    assert news_of({3: 10, 1: 8, 2: 8, 5: 9, 4: 12}) == {1: 8, 3: 10, 4: 12}
    assert news_of({}) == {}


def test_a_late_hour_joins_two_spells_and_a_newer_row_splits_them(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"

    def bring(*rows):
        rain = [seen("A", loaded, hour) | {"precipitation": mm} for loaded, hour, mm in rows]
        table(spark, OBSERVATIONS, rain).coalesce(1).write.mode("append").parquet(landing)
        run_available(jobs.start_rain_hours(spark, landing, out, ck))
        spells = rain_spells(read_keyed_table(spark, out, PLACE_HOUR, RAIN_HOURS))
        return sorted((r.spell_start.hour, r.spell_end.hour, r.rainy_hours, r.rain_mm) for r in spells.collect())

    assert bring((1, 0, 1.0), (1, 6, 0.5), (1, 13, 2.0), (1, 14, float("nan")), (1, 15, None), (1, 16, 0.0)) == [(0, 6, 2, 1.5), (13, 13, 1, 2.0)]
    assert bring((0, 9, 0.25), (1, 6, 0.5)) == [(0, 13, 4, 3.75)]
    assert bring((2, 6, 0.0)) == [(0, 0, 1, 1.0), (9, 13, 2, 2.25)]
    assert bring((1, 6, 4.0)) == [(0, 0, 1, 1.0), (9, 13, 2, 2.25)]  # an older row never comes back


def test_spells_equal_a_plain_loop(spark, data_dir):
    hours = latest_observations(spark.read.schema(OBSERVATIONS).parquet(f"{data_dir}/odd/observations.parquet"))
    expected, last = [], None
    rainy = [r for r in hours.collect() if r.precipitation is not None and r.precipitation > 0]
    for r in sorted(rainy, key=lambda r: (r.city, r.latitude, r.longitude, r.timestamp)):
        place = (r.city, r.latitude, r.longitude)
        if last and last[0] == place and r.timestamp - last[1] <= timedelta(hours=6):
            expected[-1][-1] += 1
        else:
            expected.append([*place, r.timestamp, 1])
        last = (place, r.timestamp)
    got = rain_spells(hours).select(*PLACE, "spell_start", "rainy_hours")
    assert expected and normalized(tuple(r) for r in got.collect()) == normalized(expected)


def test_entries_are_joined_whichever_response_lands_first(spark, scratch):
    places, forecasts, out, ck = (f"{scratch}/{name}" for name in ("places", "forecasts", "out", "ck"))
    hit = '{"results": [{"id": 1, "name": "Aville", "latitude": 1.5, "longitude": 2}]}'  # made up for this test

    def place(response, position, body=hit):
        return {"response_id": response, "run_id": 1, "position": position, "requested_at": day(response), "status": 200, "body": body}

    def bring(located, fetched):
        table(spark, GEOCODE_RESPONSES, located).coalesce(1).write.mode("append").parquet(places)
        table(spark, FORECAST_RESPONSES, fetched).coalesce(1).write.mode("append").parquet(forecasts)
        run_available(jobs.start_joined_loads(spark, places, forecasts, out, ck))
        rows = read_keyed_table(spark, out, ["run_id", "position"], JOINED_LOADS).collect()
        return sorted((r.position, r.city, r.forecast_status, r.hours) for r in rows)

    hours = '{"hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"]}}'
    assert bring([place(1, 0), place(2, 2, "{}")], [place(1, 1, hours)]) == [(0, "Aville", None, 0), (1, None, 200, 2)]
    assert bring([place(3, 1), place(1, 0)], [place(5, 0, '{"hourly": {"time": 3}}'), place(1, 1, hours)]) == [
        (0, "Aville", 200, 0), (1, "Aville", 200, 2),
    ]
    late = place(4, 0, hours) | {"status": 500}  # an older response changes nothing
    assert bring([], [late, place(6, 1, None) | {"status": 503}]) == [(0, "Aville", 200, 0), (1, "Aville", 503, 0)]


def test_percentiles_of_many_loads_stay_within_their_rank(spark, scratch):
    path = f"{scratch}/summaries"
    row = "city STRING, date DATE, temperature_c DOUBLE"
    stored = []
    for load in range(3):
        rows = [("A", date(2026, 3, 1 + i % 31), float((i * 7919 + load) % 4001)) for i in range(20_000)]
        rows += [("A", date(2026, 4, 2), float(load)), ("B", date(2026, 4, 1), None), ("B", date(2026, 4, 1), float("nan"))]
        add_to_summaries(spark, path, spark.createDataFrame(rows, row))
        stored += rows
    summaries = read_current(spark, path, TEMPERATURE_SUMMARIES)
    assert summaries.count() == summaries.select("city", "date").distinct().count() == 33
    got = {(r.city, r.month): r for r in percentile_history(summaries).collect()}
    assert tuple(got["B", date(2026, 4, 1)])[2:] == (0, None, None, None)
    assert tuple(got["A", date(2026, 4, 1)])[2:] == (3, 0.0, 1.0, 2.0)
    values = sorted(t for city, d, t in stored if city == "A" and d.month == 3)
    march = got["A", date(2026, 3, 1)]
    assert march.readings == len(values) == 60_000
    for share, value in ((0.1, march.p10_temp_c), (0.5, march.p50_temp_c), (0.9, march.p90_temp_c)):
        ranks = [i for i, v in enumerate(values, 1) if v == value]
        assert ranks and ranks[0] - 600 <= share * len(values) <= ranks[-1] + 600
    span = percentile_history(summaries, date(2026, 3, 31), date(2026, 4, 1)).collect()
    assert {(r.city, r.month.month): r.readings for r in span} == {("A", 3): sum(d == date(2026, 3, 31) for _, d, _ in stored), ("B", 4): 0}


@pytest.mark.parametrize("write", [False, True])
def test_no_observations_give_no_percentiles(spark, scratch, write):
    none = spark.createDataFrame([], OBSERVATIONS)
    if write:
        add_to_summaries(spark, f"{scratch}/summaries", none)
    assert percentile_history(temperature_summaries(none)).count() == 0
