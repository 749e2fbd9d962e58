"""Hourly weather read straight from the forecast service, as a table.

``HourlyWeather`` is a Spark data source. Each of its partitions is one call for one place:

    spark.dataSource.register(HourlyWeather)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    table = spark.read.format("hourly_weather").options(places="[[13.1, 80.3]]", first="2026-04-01", last="2026-04-07").load()
    table.where("latitude = 13.1 AND timestamp >= TIMESTAMP_NTZ '2026-04-05 00:00:00'")

calls the service for that place and the days from 5 April only. ``answered_hours`` gives
the same table from answers that have landed.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from meteoflow.functions.ordering import first_per_key, largest_first, newest_first
from meteoflow.functions.parse import DECIMAL_PATTERN, LOCAL_TIME_PATTERN, parse_local_timestamp, parse_reading
from meteoflow.operators.forecast import with_numbers_as_text
from meteoflow.operators.landing import drop_landed_copies, with_parsed_json
from meteoflow.schemas import HOURLY_BODY
from meteoflow.sources.http import call_with_retry, urllib_transport
from meteoflow.vocab import FORECAST_TIMEFORMAT, FORECAST_TIMEZONE, FORECAST_URL, HOURLY_VARIABLES

SPOT = ["latitude", "longitude"]


def answered_hours(
    forecast_responses: DataFrame, places: DataFrame | None = None, first: date | None = None, last: date | None = None
) -> DataFrame:
    """One row per place and local hour that the service's answers hold, with the service's own reading names.

    Of several answers with an hour the latest counts whole; its missing readings stay null.
    `places` (latitude, longitude) and the first and last local date narrow the table.
    Failed calls and times that can't be parsed give no row.
    """
    asked = forecast_responses.where((F.col("status") == 200) & F.col("body").isNotNull())
    if places is not None:
        asked = asked.join(places.select(*SPOT), SPOT, "left_semi")
    landed = drop_landed_copies(asked.select("response_id", *SPOT, "requested_at", "body"))
    parsed = with_parsed_json(landed.withColumn("body", with_numbers_as_text(F.col("body"))), "body", HOURLY_BODY, "parsed")
    hours = parsed.select("response_id", *SPOT, "requested_at", F.col("parsed.hourly").alias("h"), F.posexplode("parsed.hourly.time").alias("index", "text"))
    readings = [parse_reading(F.get(F.col(f"h.{name}"), F.col("index"))).alias(name) for name in HOURLY_VARIABLES]
    rows = hours.select(*SPOT, parse_local_timestamp(F.col("text")).alias("timestamp"), *readings, "requested_at", "response_id", "index")
    rows = rows.where(F.col("timestamp").isNotNull())
    if first is not None:
        rows = rows.where(F.to_date("timestamp") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.to_date("timestamp") <= F.lit(last))
    order = [newest_first(F.col("requested_at")), largest_first(F.col("response_id")), "index"]
    return first_per_key(rows, [*SPOT, "timestamp"], order).select(*SPOT, "timestamp", *HOURLY_VARIABLES)


@dataclass
class PlaceCall(InputPartition):
    """One call: a place and its local days."""

    latitude: float
    longitude: float
    first: date
    last: date


class HourlyWeather(DataSource):
    """Options: `places`, a JSON list of [latitude, longitude] pairs; `first` and `last`, local dates.

    A subclass can put another `transport` in place of the network. Failed calls are retried
    and then give no rows.
    """

    transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls) -> str:
        return "hourly_weather"

    def schema(self) -> str:
        return "latitude double, longitude double, timestamp timestamp_ntz, " + ", ".join(f"{name} double" for name in HOURLY_VARIABLES)

    def reader(self, schema) -> HourlyReader:
        places = dict.fromkeys((float(latitude), float(longitude)) for latitude, longitude in json.loads(self.options["places"]))
        days = date.fromisoformat(self.options["first"]), date.fromisoformat(self.options["last"])
        return HourlyReader(list(places), *days, self.transport)


TESTS = {
    EqualTo: operator.eq, In: lambda value, among: value in among, GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le,
}


class HourlyReader(DataSourceReader):
    def __init__(self, places: list[tuple[float, float]], first: date, last: date, transport):
        self.places, self.first, self.last, self.transport = places, first, last, transport

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the calls by place and day; Spark still checks the hours within a day."""
        for given in filters:
            column, test = getattr(given, "attribute", None), TESTS.get(type(given))
            if test and column in (("latitude",), ("longitude",)):
                part = SPOT.index(column[0])
                self.places = [place for place in self.places if test(place[part], given.value)]
                continue
            if test and column == ("timestamp",) and isinstance(given.value, datetime):
                if isinstance(given, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    self.first = max(self.first, given.value.date())
                if isinstance(given, (EqualTo, LessThan, LessThanOrEqual)):
                    self.last = min(self.last, given.value.date())
            yield given

    def partitions(self) -> list[PlaceCall]:
        return [PlaceCall(*place, self.first, self.last) for place in self.places] if self.first <= self.last else []

    def read(self, partition: PlaceCall | None) -> Iterator[tuple]:
        if partition is None:  # Spark's stand-in where no call is left
            return
        params = {
            "latitude": str(partition.latitude), "longitude": str(partition.longitude), "hourly": ",".join(HOURLY_VARIABLES),
            "start_date": str(partition.first), "end_date": str(partition.last),
            "timezone": FORECAST_TIMEZONE, "timeformat": FORECAST_TIMEFORMAT,
        }
        body = call_with_retry({"url": FORECAST_URL, "params": params}, self.transport)[2]
        answer = json.loads(body, parse_float=str, parse_int=str) if body else None
        hourly = answer.get("hourly") if isinstance(answer, dict) else None
        if not isinstance(hourly, dict) or not isinstance(hourly.get("time"), list):
            return
        start, end = datetime.combine(partition.first, time()), datetime.combine(partition.last + timedelta(days=1), time())
        columns = [hourly[name] if isinstance(hourly.get(name), list) else [] for name in HOURLY_VARIABLES]
        seen = set()
        for index, text in enumerate(hourly["time"]):
            at = _local_time(text)
            if at and start <= at < end and at not in seen:
                seen.add(at)
                yield partition.latitude, partition.longitude, at, *(_reading(c[index]) if index < len(c) else None for c in columns)


def _local_time(text: str | None) -> datetime | None:
    text = str(text).strip()
    try:
        return datetime.fromisoformat(text) if re.match(LOCAL_TIME_PATTERN, text) else None
    except ValueError:  # such as 30 February
        return None


def _reading(text: str | None) -> float | None:
    text = str(text).strip()
    value = float(text) if re.match(DECIMAL_PATTERN, text) else math.inf
    return value if math.isfinite(value) else None
