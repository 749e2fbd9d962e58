"""Parsing of landed text into typed values, and zone-free time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.text import strip_ws

# A local wall-clock time: yyyy-MM-dd, 'T' or a space, HH:mm, optional :ss.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"

# A plain signed decimal with an optional exponent; no NaN, infinity, comma or suffix.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_HOUR = 3_600_000_000


def parse_local_timestamp(col: Column) -> Column:
    """Trimmed text -> TIMESTAMP_NTZ, null unless it is a real date-time in the accepted layout.

    The layout check comes first because a bare cast also accepts one-digit fields,
    fractions and zone suffixes; the cast then rejects impossible dates such as Feb 30.
    """
    text = strip_ws(col.cast("string"))
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


# Characters a plain decimal may contain; the cast then checks their arrangement.
_DECIMAL_CHARS = "0123456789+-.eE"


def parse_reading(col: Column, default: float | None = None) -> Column:
    """Trimmed text (or a number) -> DOUBLE; `default` (null unless given) unless it is a finite plain decimal.

    A character check stands in for the pattern: once only digits, signs, '.', 'e'
    and 'E' remain, the cast accepts exactly the plain decimals (it would also take
    'NaN', 'Infinity', hex floats and 'd'/'f' suffixes, which the check rules out).
    """
    text = strip_ws(col.cast("string"))
    plain = (F.translate(text, _DECIMAL_CHARS, "") == "") & (F.length(text) > 0)
    value = F.when(plain, text.try_cast("double"))
    parsed = F.when(F.abs(value) < F.lit(float("inf")), value)
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def truncate_code(value: Column) -> Column:
    """Weather code as BIGINT truncated toward zero; missing or out of range -> -1."""
    return F.coalesce(value.try_cast("bigint"), F.lit(-1).cast("bigint"))


def ntz_epoch_micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col)


def utc_wall_micros(col: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (instant)."""
    return F.unix_micros(col)
