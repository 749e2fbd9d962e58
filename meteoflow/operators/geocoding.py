"""Geocoding responses -> resolved places, and the location cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.ordering import first_per_key, largest_first, newest_first
from meteoflow.functions.text import strip_ws
from meteoflow.operators.landing import drop_landed_copies, with_parsed_json
from meteoflow.schemas import GEOCODE_BODY, GEOCODE_HIT
from meteoflow.vocab import UNKNOWN


LOCATION_COLUMNS = [
    "response_id", "run_id", "position", "query", "location_id", "city", "country", "latitude", "longitude",
]


def geocode_locations(geocode_responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One resolved place per successful geocoding response, from its first hit.

    A response resolves when its status is 200 and its body's first hit has a name
    and numeric coordinates. country is 'unknown' when the key is absent and stays
    null when it is JSON null. `keep` names extra response columns to carry along.
    """
    columns = ["response_id", "run_id", "position", "query", *keep]
    return located_responses(drop_landed_copies(geocode_responses.select(*columns, "status", "body")), keep)


def located_responses(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The place of each response that resolves, row by row, so that streams can use it too."""
    passthrough = ["response_id", "run_id", "position", "query", *keep]
    ok = landed.where((F.col("status") == 200) & F.col("body").isNotNull())
    parsed_body = with_parsed_json(ok, "body", GEOCODE_BODY, "_parsed")
    first = parsed_body.select(*passthrough, F.get(F.col("_parsed.results"), 0).alias("_first"))
    hit = with_parsed_json(first, "_first", GEOCODE_HIT, "hit")
    parsed = hit.select(
        *passthrough,
        F.col("hit")["id"].try_cast("bigint").alias("location_id"),
        F.col("hit")["name"].alias("city"),
        F.when(F.map_contains_key("hit", "country"), F.col("hit")["country"])
        .otherwise(F.lit(UNKNOWN))
        .alias("country"),
        F.col("hit")["latitude"].try_cast("double").alias("latitude"),
        F.col("hit")["longitude"].try_cast("double").alias("longitude"),
    )
    return parsed.where(
        F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def resolved_entries(locations: DataFrame) -> DataFrame:
    """One resolved place per plan entry (run_id, position): the largest response_id wins."""
    return first_per_key(locations, ["run_id", "position"], [largest_first(F.col("response_id"))])


def geocode_name_mismatch(locations: DataFrame) -> DataFrame:
    """Resolved entries whose geocoded name differs from the stripped query, ignoring case."""
    differs = F.lower(strip_ws(F.col("query"))) != F.lower(F.col("city"))
    return locations.where(differs).select("response_id", "run_id", "position", "query", "city")


def refresh_location_cache(known_locations: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Merge successful geocoding results into the location cache, one row per stripped query.

    The newest cached_at wins; ties go to the larger location_id, then to a fresh
    geocoding result over a cached row, then to the smaller latitude and longitude.
    """
    fresh = geocode_locations(geocode_responses, keep=("requested_at",)).select(
        strip_ws(F.col("query")).alias("query"),
        "location_id", "city", "country", "latitude", "longitude",
        F.col("requested_at").alias("cached_at"),
        F.lit(0).alias("_source"),
    )
    cached = known_locations.select(
        strip_ws(F.col("query")).alias("query"),
        "location_id", "city", "country", "latitude", "longitude", "cached_at",
        F.lit(1).alias("_source"),
    )
    candidates = fresh.unionByName(cached).where(F.col("query") != "")
    best = first_per_key(
        candidates,
        ["query"],
        [
            newest_first(F.col("cached_at")),
            largest_first(F.col("location_id")),
            "_source",
            "latitude",
            "longitude",
        ],
    )
    return best.select("query", "location_id", "city", "country", "latitude", "longitude", "cached_at")
