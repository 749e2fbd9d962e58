"""Pick one row per key under a total order, reduced inside each input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LONG_MAX = 9_223_372_036_854_775_807


def newest_first(ts: Column) -> Column:
    """Order key putting later instants first and null (unknown) instants last."""
    return F.coalesce(-F.unix_micros(ts), F.lit(_LONG_MAX))


def largest_first(value: Column) -> Column:
    """Order key putting larger integers first and nulls last."""
    return F.coalesce(-value.cast("bigint"), F.lit(_LONG_MAX))


def order_names(order: Sequence[Column | str]) -> list[str]:
    return [item for item in order if isinstance(item, str)]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per distinct key: the first row when sorted by `order` ascending, nulls first.

    Order items are column names or computed Columns. A named column is carried in
    the packed struct once, both as order key and as value; computed keys come
    first. Rows equal in every order item are resolved by the remaining columns in
    column order, so the choice is deterministic. Column order is kept.

    Tables use a row number, of which Spark keeps the first of each key before it
    shuffles, so a key with very many rows never lands whole in one task. Streams can't
    use that window and aggregate ``min(struct(order..., row))`` instead.
    """
    rest = [c for c in df.columns if c not in keys]
    if not df.isStreaming:
        by = [F.col(item) if isinstance(item, str) else item for item in order]
        by += [F.col(c) for c in rest if c not in order_names(order)]
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[c.asc_nulls_first() for c in by]))
        return df.withColumn("_place", place).where(F.col("_place") == 1).select(*df.columns)
    fields, named = [], []
    for i, item in enumerate(order):
        if isinstance(item, str):
            fields.append(F.col(item).alias(item))
            named.append(item)
        else:
            fields.append(item.alias(f"_k{i}"))
    fields += [F.col(c).alias(c) for c in rest if c not in named]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in rest]).select(*df.columns)
