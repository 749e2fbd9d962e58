"""Category and label expressions derived from readings."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.vocab import (
    HEAT_INDEX_BANDS,
    HEAT_INDEX_FLOOR,
    UNKNOWN,
    WEATHER_CODE_LABELS,
    WIND_BANDS,
    WIND_CEILING,
)


def _missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def heat_index_category(apparent: Column, missing_label: str = UNKNOWN) -> Column:
    """Comfort category of an apparent temperature (°C); missing readings get missing_label."""
    expr = F.when(_missing(apparent), F.lit(missing_label))
    for bound, label in HEAT_INDEX_BANDS:
        expr = expr.when(apparent >= bound, F.lit(label))
    return expr.otherwise(F.lit(HEAT_INDEX_FLOOR))


def wind_category(speed: Column, missing_label: str = UNKNOWN) -> Column:
    """Wind category of a wind speed (km/h); missing readings get missing_label."""
    expr = F.when(_missing(speed), F.lit(missing_label))
    for bound, label in WIND_BANDS:
        expr = expr.when(speed < bound, F.lit(label))
    return expr.otherwise(F.lit(WIND_CEILING))


def weather_description(code: Column) -> Column:
    """Label of a WMO weather code; codes outside the table (and null) are 'unknown'."""
    labels = F.create_map(
        *chain.from_iterable((F.lit(c).cast("bigint"), F.lit(label)) for c, label in WEATHER_CODE_LABELS.items())
    )
    return F.coalesce(F.try_element_at(labels, code.cast("bigint")), F.lit(UNKNOWN))


def has_weather_label(code: Column) -> Column:
    """True when the code is one of the labelled WMO codes (null for a null code)."""
    return code.isin(list(WEATHER_CODE_LABELS))


def feels_like_delta(apparent: Column, actual: Column) -> Column:
    """Apparent minus actual temperature, rounded half to even to 2 decimals; null if either is null."""
    return F.rint((apparent - actual) * 100) / 100 + F.lit(0.0)


def is_rainy(precipitation: Column) -> Column:
    """Rain flag: precipitation strictly above zero; a missing amount is dry."""
    return F.coalesce(precipitation > 0, F.lit(False))
