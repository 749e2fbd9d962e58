"""Exact means, sums and shares with half-away-from-zero rounding.

Each value is first taken to 6 decimal places as DECIMAL(18,6), which leaves room for
sums over any number of rows; no reading comes near its bound. Sums stay exact in
decimal arithmetic, and a mean is rounded with integer division (SQL ``div``) on the
exact sum, so no rounded intermediate quotient can move a result across a tie.
The finishing helpers take the names of aggregated columns because ``div`` is only
reachable through a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO_DECIMAL = "decimal(18,6)"


def micro(col: Column) -> Column:
    """A double taken to 6 decimal places; values too large for the decimal become null."""
    return col.try_cast(MICRO_DECIMAL)


def exact_sum(col: Column) -> Column:
    """Aggregate: exact sum of the values at 6 decimals (null when all are null)."""
    return F.sum(micro(col))


def exact_count(col: Column) -> Column:
    """Aggregate: number of values that take part in exact_sum."""
    return F.count(micro(col))


def rounded_mean(total: str, n: str, digits: int) -> Column:
    """Mean of aggregated columns total / n, half away from zero to `digits` decimals; null when n = 0."""
    scale = 10**digits
    return F.expr(
        f"CASE WHEN `{n}` > 0 THEN CAST(sign(`{total}`) * "
        f"((abs(`{total}`) * {2 * scale} + `{n}`) div (`{n}` * 2)) AS DOUBLE) / {scale} END"
    )


def rounded(value: Column, digits: int) -> Column:
    """A decimal rounded half away from zero to `digits` decimals, as DOUBLE."""
    return F.round(value, digits).cast("double")


def rounded_pct(part: str, whole: str) -> Column:
    """100 * part / whole for aggregated count columns, half away from zero to 1 decimal."""
    return F.expr(
        f"CASE WHEN `{whole}` > 0 THEN "
        f"CAST((CAST(`{part}` AS BIGINT) * 2000 + `{whole}`) div (CAST(`{whole}` AS BIGINT) * 2) AS DOUBLE) / 10 END"
    )
