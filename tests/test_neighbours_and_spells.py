"""Nearest places over the whole sphere, and spells across the edges of blocks, against plain comparisons."""

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meteoflow.operators import nearest
from meteoflow.operators.spells import BLOCK_DAYS, wettest_day_window
from meteoflow.schemas import OBSERVATIONS, PLACE


def table(spark, rows):
    """Stored observations from dicts; absent columns are null."""
    names = OBSERVATIONS.fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], OBSERVATIONS)


def km(a, b):
    (_, lat1, lon1), (_, lat2, lon2) = a, b
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def places():
    rng = random.Random(7)
    found = [(f"p{k}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for k in range(400)]
    found += [("north", 90.0, 0.0), ("near north", 89.9, -170.0), ("beyond", 89.5, 10.0), ("south", -90.0, 5.0), ("near south", -89.0, 100.0)]
    found += [("east", 10.0, 179.9), ("west", 10.0, -179.9), ("line", 10.1, 180.0), ("same", 10.1, 180.0), ("turned", 10.1, 540.0)]
    return found


def test_near_places_equal_full_comparison(spark):
    df = spark.createDataFrame([*places(), ("lost", 91.0, 0.0), ("nowhere", float("nan"), 0.0), ("none", None, 0.0)], "city string, latitude double, longitude double")
    for reach in (40.0, 250.0, 3000.0, 25000.0):
        got = {(tuple(r.place), tuple(r.donor)) for r in nearest.near_places(df, df, reach).collect()}
        wanted = {(a, b) for a in places() for b in places() if a != b and km(a, b) <= reach}
        assert got == wanted and len(wanted) > 10


def test_a_crowd_without_readings_is_passed_over(spark):
    """The nearest places lack the hour, so that one beyond the first few has to serve."""
    hour, later = datetime(2026, 3, 1), datetime(2026, 3, 1, 1)
    crowd = [{"city": f"c{k:02}", "latitude": 1.0, "longitude": 1 + k / 1000, "timestamp": later, "temperature_c": float(k)} for k in range(3 * nearest.FIRST)]
    far = {"city": "far", "latitude": 1.5, "longitude": 1.0, "timestamp": hour, "temperature_c": 7.0}
    asking = [{"city": "asks", "latitude": 1.0, "longitude": 0.9995, "timestamp": t, "temperature_c": x} for t, x in ((hour, None), (later, float("nan")))]
    rows = nearest.nearest_place_fill(table(spark, [*crowd, far, *asking]), 100.0).orderBy("timestamp").collect()
    assert [(r.donor_city, r.filled_temperature_c) for r in rows] == [("far", 7.0), ("c00", 0.0)]


def test_wettest_day_across_blocks(spark):
    rng = random.Random(3)
    edge = datetime(1970, 1, 1) + timedelta(days=BLOCK_DAYS * 680)
    rain = {edge + timedelta(hours=h): rng.choice([0.0, None, 0.5, 1.25, float("nan")]) for h in range(-60, 60) if rng.random() < 0.8}
    rain |= {edge - timedelta(hours=3): 9.0, edge + timedelta(hours=20): 9.0}
    rows = [{"city": "wet", "latitude": 1.0, "longitude": 2.0, "timestamp": t, "precipitation": x} for t, x in rain.items()]
    dry = {"city": "dry", "latitude": 1.0, "longitude": 2.0, "timestamp": edge}
    value = lambda x: 0.0 if x is None or x != x else x
    windows = []
    for start, x in rain.items():
        if value(x) > 0:
            inside = [value(y) for t, y in rain.items() if start <= t < start + timedelta(hours=24)]
            windows.append((-sum(inside), start, len(inside)))
    total, start, n = min(windows)
    got = {r.city: tuple(r)[len(PLACE) :] for r in wettest_day_window(table(spark, [*rows, dry])).collect()}
    assert got == {"wet": (start, -total, n), "dry": (None, 0.0, 0)}


def test_given_tables_have_hours_to_fill(spark, data_dir):
    stored = spark.read.schema(OBSERVATIONS).parquet(f"{data_dir}/sf0.01/observations.parquet")
    filled = nearest.nearest_place_fill(stored)
    assert filled.where(F.col("donor_city").isNotNull()).count() > 0
