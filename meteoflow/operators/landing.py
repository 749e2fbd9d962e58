"""Landed API responses: drop identical copies without shuffling the bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_parsed_json(df: DataFrame, column: str, schema, name: str) -> DataFrame:
    """Add ``from_json(column)`` as column `name`, parsed once per row.

    Catalyst pushes a filter below the projection that computes a column by
    substituting the column's expression, so a filter on parsed fields would parse
    the body again for every predicate. A generator's output cannot be substituted;
    putting the parse in a one-element explode keeps it to one parse per row.
    """
    return df.select("*", F.explode(F.array(F.from_json(F.col(column), schema))).alias(name))


def drop_landed_copies(df: DataFrame, key: str = "response_id") -> DataFrame:
    """Keep one row per key, for tables where rows equal in `key` are identical copies.

    Only the key column is shuffled to find the keys that landed more than once, and
    only rows of those keys are deduplicated; rows with a single copy pass through
    without a shuffle. The copied-key list is joined once (AQE broadcasts it when its
    measured size allows, else it is a shuffle join). Splitting the tagged rows reads
    the table in two branches, which costs a second scan but never shuffles the
    bodies of rows that landed once.
    """
    copied = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(key, F.lit(True).alias("_copied"))
    )
    tagged = df.join(copied, key, "left")
    singles = tagged.where(F.col("_copied").isNull()).drop("_copied")
    copies = tagged.where(F.col("_copied")).drop("_copied").dropDuplicates([key])
    return singles.unionByName(copies).select(*df.columns)
