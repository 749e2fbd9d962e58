"""Alerts for places that bring no new hour for longer than a load looks back.

A place has news when a load brings a later hour than all earlier loads did. Its state
holds only these loads: any other can become news only by a later hour, which arrives
with the row that makes it so. A timer raises the alert while the place is still silent.

Timers run on the loads' own clock, the greatest ingested_at seen. Spark drops rows that
are older than the watermark, so the watermark trails that clock by LATEST_ROWS, and
timers are set as much earlier: late rows still count, and alerts aren't delayed.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meteoflow.functions.parse import ntz_epoch_micros
from meteoflow.schemas import PLACE, SILENCES

LATEST_ROWS = timedelta(days=30 * 365)  # how much older than the newest load a row may be
_TRAILING = LATEST_ROWS // timedelta(microseconds=1)
_CHANGES = "city string, latitude double, longitude double, silent_since long, resumed_at long, silent boolean"


def news_of(loads: dict[int, int]) -> dict[int, int]:
    """Of loads (instant -> latest hour), those that brought a later hour than all before them, in order."""
    news, latest = {}, None
    for at in sorted(loads):
        if latest is None or loads[at] > latest:
            news[at] = latest = loads[at]
    return news


def silences(news: list[int], max_silence: int, still_silent: bool) -> dict[int, int | None]:
    """Start and end of each silence longer than `max_silence`; the last one has no end yet."""
    ended = {a: b for a, b in zip(news, news[1:]) if b - a > max_silence}
    return ended | ({news[-1]: None} if still_silent else {})


def _latest_hours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The latest hour of each place and load in a batch, so that a place with very many rows sends few."""
    for batch in batches:
        names = [*PLACE, "ingested_at"]
        latest = pa.Table.from_batches([batch]).group_by(names).aggregate([("hour", "max")])
        yield from latest.rename_columns([*names, "hour"]).select(batch.schema.names).to_batches()


def silence_changes(observations: DataFrame, max_silence: timedelta) -> DataFrame:
    """Changes of the alerts of a stream of observations, keyed by place and silent_since.

    `silent` is false for an alert that late rows have shown to be wrong. Instants are
    compared to the millisecond when an alert is raised.
    """
    allowed = max_silence // timedelta(microseconds=1)

    def advance(place: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ats, hours, alerted = state.get if state.exists else ([], [], False)
        before = silences(list(ats), allowed, alerted)
        loads = dict(zip(ats, hours))
        for part in rows:
            for at, hour in zip(part["at"].tolist(), part["hour"].tolist()):
                loads[at] = max(hour, loads.get(at, hour))
        news = news_of(loads)
        due = max(news) + allowed
        watermark = state.getCurrentWatermarkMs()
        alerted = watermark > 0 and watermark * 1000 + _TRAILING > due
        state.update((list(news), list(news.values()), alerted))
        if not alerted:
            state.setTimeoutTimestamp(max((due - _TRAILING) // 1000, watermark, 1))
        after = silences(list(news), allowed, alerted)
        changes = [(*place, at, end, True) for at, end in after.items() if at not in before or before[at] != end]
        changes += [(*place, at, None, False) for at in before if at not in after]
        if changes:
            yield pd.DataFrame(changes, columns=SILENCES.fieldNames()).astype({"resumed_at": "Int64"})

    loads = observations.select(*PLACE, "ingested_at", ntz_epoch_micros(F.col("timestamp")).alias("hour")).dropna(subset=["ingested_at", "hour"])
    latest = loads.mapInArrow(_latest_hours, loads.schema).withColumn("at", F.unix_micros("ingested_at"))
    changes = latest.withWatermark("ingested_at", f"{LATEST_ROWS.days} days").groupBy(*PLACE).applyInPandasWithState(
        advance, _CHANGES, "ats array<long>, hours array<long>, alerted boolean", "update", GroupStateTimeout.EventTimeTimeout
    )
    return changes.withColumns({name: F.timestamp_micros(name) for name in ("silent_since", "resumed_at")})
