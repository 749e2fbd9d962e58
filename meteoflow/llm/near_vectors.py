"""Near-duplicate embeddings by exact cosine, found through int8 products with proven error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.components import connected_components, joined_roots
from meteoflow.sinks.work import stage

EXACT_WIDTH = 1024  # so many products of two int8 sum exactly in float32
PAIRS = 1 << 15


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


class Quantised:
    """Unit vectors as int8 steps, with the length of what rounding left over."""

    def __init__(self, vectors: np.ndarray):
        # Dividing by the largest component first keeps very large and very small vectors in range.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.unit = unit
        self.scale = np.abs(unit).max(axis=1) / 127
        self.steps = np.rint(unit / self.scale[:, None]).astype(np.int8)
        rounded = self.steps * self.scale[:, None]
        self.error = np.linalg.norm(unit - rounded, axis=1)
        self.length = np.linalg.norm(rounded, axis=1)


def near_pairs(a: Quantised, b: Quantised, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) whose cosine in double precision is at least `threshold`.

    With unit vectors u = p + d and v = q + e (rounded part and rest), u.v differs from
    p.q by d.q + u.e, which is at most |d||q| + |e|. Only pairs that can reach the
    threshold within this bound are computed in full.
    """
    product = np.zeros((len(a.steps), len(b.steps)))
    for low in range(0, a.steps.shape[1], EXACT_WIDTH):
        part = slice(low, low + EXACT_WIDTH)
        product += a.steps[:, part].astype(np.float32) @ b.steps[:, part].astype(np.float32).T
    product *= a.scale[:, None] * b.scale
    product += a.error[:, None] * b.length + b.error + 1e-9
    i, j = np.nonzero(product >= threshold)
    keep = [np.zeros(0, bool)]
    for low in range(0, len(i), PAIRS):
        left, right = i[low : low + PAIRS], j[low : low + PAIRS]
        keep.append(np.einsum("ij,ij->i", a.unit[left], b.unit[right]) >= threshold)
    keep = np.concatenate(keep)
    return i[keep], j[keep]


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links within one tile: two blocks against each other, or one against itself."""
        table = table.combine_chunks()
        node, copies, own, low, high = (table.column(c).to_numpy() for c in ("node", "copies", "block", "low", "high"))
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        i, j = near_pairs(Quantised(vectors[first]), Quantised(vectors[second]), threshold) if len(first) and len(second) else (first[:0], second[:0])
        i, j = first[i], second[j]
        apart = i < j if len(low) and low[0] == high[0] else np.ones(len(i), bool)
        i, j = i[apart], j[apart]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        root = joined_roots(np.arange(len(node)), i, j)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": node[root[some]]})

    return run


def vector_groups(vectors: DataFrame, threshold: float = 0.98, block: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, label, embedding).

    Two vectors are linked if their labels are equal and not null, they are equally long,
    and their cosine is at least `threshold`. `n_links` counts the other vectors linked
    directly; `component_id` is the smallest vec_id reachable, the own one included;
    `kept` marks the rows that are their component's smallest. Vectors that are null,
    empty or zero or hold a null or a non-finite component link with nothing, nor do rows
    without a vec_id, whose component is null.

    Equal vectors are merged first and count with their number. The others of a label are
    dealt into blocks of about `block` rows, and each pair of blocks is one task's work,
    so a label of any size is spread evenly. A task returns counts and one link for each
    vector, never its pairs.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").alias("kind"), vector.alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("kind").isNotNull() & finite(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))
    nodes = stage(usable.groupBy("kind", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    sizes = stage(nodes.groupBy("kind", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "sizes")
    dealt = nodes.withColumn("width", F.size("vector")).join(sizes, ["kind", "width"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "kind", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector"
    )
    found = stage(tiles.groupBy("kind", "width", "low", "high").applyInArrow(_tile(threshold), "node long, links long, root long"), "near")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = stage(nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("kind").alias("of_kind"), F.col("vector").alias("of_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"),
    ), "named")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(named, (F.col("kind") == F.col("of_kind")) & (F.col("vector") == F.col("of_vector")), "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
