"""Readings from the nearest place, found with a grid on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.ordering import first_per_key
from meteoflow.operators.dedup import latest_observations
from meteoflow.schemas import PLACE, PLACE_HOUR
from meteoflow.sinks.work import stage

EARTH_KM = 6371.0
FIRST = 16  # nearest places that are tried before all others within reach


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Shortest way between two points over the sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _on_sphere(latitude: str, longitude: str) -> Column:
    return (F.abs(F.col(latitude)) <= 90) & (F.abs(F.col(longitude)) < float("inf"))


def _cells_in_band(band: Column, height: float) -> Column:
    """How many cells a band of latitudes is cut into, each at least `height` degrees of a great circle wide."""
    south = band * height - 90
    widest = F.greatest(F.abs(south), F.abs(south + height))
    return F.when(widest < 90, F.greatest(F.floor(F.cos(F.radians(widest)) * 360 / height), F.lit(1))).otherwise(1).cast("long")


def _cell(longitude: Column, cells: Column) -> Column:
    return F.floor((longitude + 180) / 360 * cells)


def near_places(places: DataFrame, among: DataFrame, max_km: float) -> DataFrame:
    """(place, donor, distance_km) for each of `places` and the other places of `among` within `max_km`.

    The sphere is cut into bands of latitude and these into cells as wide as the reach, so
    a place meets only the cells around it: about nine, more near a pole, and on both
    sides of the date line. The result grows with the density of places, not with
    their hours.
    """
    height = min(180.0, math.degrees(max(max_km, 1.0) / EARTH_KM) * (1 + 1e-9))
    lat, lon = F.col("latitude"), F.col("longitude")
    band = lambda latitude: F.floor((latitude + 90) / height)
    donors = among.where(_on_sphere("latitude", "longitude")).withColumn("band", band(lat))
    cells = _cells_in_band(F.col("band"), height)
    donors = donors.select(F.struct(*PLACE).alias("donor"), "band", F.pmod(_cell(lon, cells), cells).alias("cell"))
    # The reach in degrees of longitude, the whole circle where a pole is within it.
    reach = F.when(F.abs(lat) + height < 90, F.degrees(F.asin(F.sin(F.radians(F.lit(height))) / F.cos(F.radians(lat))))).otherwise(180.0)
    around = places.where(_on_sphere("latitude", "longitude")).select(
        F.struct(*PLACE).alias("place"), lon.alias("lon"), reach.alias("reach"),
        F.explode(F.sequence(band(F.greatest(lat - height, F.lit(-90.0))), band(F.least(lat + height, F.lit(90.0))))).alias("band"),
    )
    first, last = _cell(F.col("lon") - F.col("reach"), cells), _cell(F.col("lon") + F.col("reach"), cells)
    around = around.select("place", "band", cells.alias("cells"), F.explode(F.sequence(first, F.least(last, first + cells - 1))).alias("cell"))
    around = around.select("place", "band", F.pmod("cell", "cells").alias("cell"))
    far = distance_km(F.col("place.latitude"), F.col("place.longitude"), F.col("donor.latitude"), F.col("donor.longitude"))
    met = around.join(donors, ["band", "cell"]).where(F.col("place") != F.col("donor")).withColumn("distance_km", far)
    return met.where(F.col("distance_km") <= max_km).select("place", "donor", "distance_km")


def nearest_place_fill(observations: DataFrame, max_km: float = 250.0) -> DataFrame:
    """For each stored hour without a temperature, that of the nearest other place with one for the same hour.

    Over the newest row of each place and hour. Equally near places go by name, then
    latitude, then longitude. Hours without such a place within `max_km` keep nulls, and so
    do places whose coordinates lie on no sphere. Filled values are never passed on.

    Which places are near is worked out once for each place. The nearest FIRST of them
    settle almost every hour; only hours that are left look at all the others.
    """
    temperature = F.col("temperature_c")
    hours = stage(latest_observations(observations, ["temperature_c"]).select(*PLACE_HOUR, F.nanvl(temperature, F.lit(None)).alias("temperature_c")), "hours")
    missing = hours.where(temperature.isNull()).select(F.struct(*PLACE).alias("place"), "timestamp")
    given = hours.where(temperature.isNotNull()).select(F.struct(*PLACE).alias("donor"), "timestamp", "temperature_c")
    near = near_places(missing.select("place.*").distinct(), given.select("donor.*").distinct(), max_km)
    order = ["distance_km", "donor"]
    near = stage(near.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order))), "near")

    def filled(left: DataFrame, some: DataFrame) -> DataFrame:
        offers = left.join(some.drop("rank"), "place").join(given, ["donor", "timestamp"])
        return first_per_key(offers, ["place", "timestamp"], order)

    soon = stage(filled(missing, near.where(F.col("rank") <= FIRST)), "filled")
    late = filled(missing.join(soon, ["place", "timestamp"], "left_anti"), near.where(F.col("rank") > FIRST))
    found = soon.unionByName(late).select(
        *(F.col(f"place.{c}").alias(c) for c in PLACE), "timestamp", F.col("temperature_c").alias("filled_temperature_c"),
        *(F.col(f"donor.{c}").alias(f"donor_{c}") for c in PLACE), "distance_km",
    )
    return hours.where(temperature.isNull()).select(*PLACE_HOUR).join(found, PLACE_HOUR, "left")
