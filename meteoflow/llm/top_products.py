"""Exact top-k search by inner product with M-trees."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.near_vectors import finite

PAGE = 256


@dataclass
class Node:
    """A page of an M-tree: a pivot, the radius that covers all below it, and either members or child pages.

    `to_pivot` are the members' or children's distances to the pivot, stored once when
    the tree is built.
    """

    pivot: np.ndarray
    radius: float
    to_pivot: np.ndarray
    members: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


class MTree:
    """Integer vectors in a metric space where the nearest point has the largest inner product.

    Each vector v gets one more coordinate that brings all to the same length m; for a
    query q with 0 in that place, |q - v|^2 = |q|^2 + m^2 - 2 q.v.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.square = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray) -> Node:
        points = self.points[members]
        pivot = points.mean(axis=0)
        away = np.linalg.norm(points - pivot, axis=1)
        if len(members) <= PAGE or away.max() == 0:
            return Node(pivot, away.max(), away, members)
        one = points[away.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        order = np.argsort(np.linalg.norm(points - one, axis=1) - np.linalg.norm(points - other, axis=1), kind="stable")
        children = [self._build(members[half]) for half in np.array_split(order, 2)]
        return Node(pivot, away.max(), np.array([np.linalg.norm(c.pivot - pivot) for c in children]), None, children)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's k best, itself left out; ties go to the smaller id, free places have score -inf.

        Pages are opened best first for a block of queries at once. A query passes over a
        page or a member if the triangle inequality, applied to stored distances, shows
        that it can't reach the query's k-th best score so far.
        """
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        flat = np.column_stack([queries, np.zeros(len(queries))])
        base = (queries**2).sum(axis=1) + self.square
        reach = lambda gap: (base[:, None] - np.maximum(gap, 0) ** 2) / 2 * (1 + 1e-9) + 1e-6 * (1 + base[:, None])
        distance = lambda node: np.linalg.norm(flat - node.pivot, axis=1)
        start = distance(self.root)
        heap = [(0.0, 0, self.root, start, reach((start - self.root.radius)[:, None])[:, 0])]
        serial = 0
        while heap:
            _, _, node, away, most = heapq.heappop(heap)
            on = np.flatnonzero(most >= best[:, -1])
            if not len(on):
                continue
            if node.children:
                for child, between in zip(node.children, node.to_pivot):
                    far = reach((np.abs(away - between) - child.radius)[:, None])[:, 0]
                    if (far >= best[:, -1]).any():  # else not even the distance is computed
                        apart = distance(child)
                        bound = reach((apart - child.radius)[:, None])[:, 0]
                        serial += 1
                        heapq.heappush(heap, (-float(bound.max()), serial, child, apart, bound))
                continue
            near = (reach(np.abs(away[:, None] - node.to_pivot))[on] >= best[on, -1:]).any(axis=0)
            members = node.members[near]
            scores = queries[on] @ self.vectors[members].T
            ids = np.broadcast_to(self.ids[members], scores.shape)
            scores = np.where(ids == query_ids[on, None], -np.inf, scores)
            better = (scores >= best[on, -1:]).any(axis=1)
            on, scores, ids = on[better], np.hstack([best[on], scores])[better], np.hstack([found[on], ids])[better]
            order = np.lexsort((ids, -scores))[:, :k]
            best[on], found[on] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        return found, best


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, steps: int = 64, tree_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of highest integer inner product.

    `queries` and `vectors` are (vec_id, embedding). Every component x counts as
    floor(steps * x). Ranks start at 1; ties go to the smaller vec_id; a query never finds
    its own vec_id and finds fewer than k if there are no more. Rows without a vec_id or
    with a vector that is null or empty or holds a null or non-finite component take no
    part, and vectors only meet others of their width. Scores are exact as long as they
    stay below 2**53.

    Vectors are dealt by hash to trees of about `tree_rows`, queries to blocks of about
    `query_rows`. Each pair of tree and block is one task's work, which returns k rows for
    each query; these are ranked at the end.
    """

    def ready(df: DataFrame, rows: int, asks: bool) -> tuple[DataFrame, int]:
        whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * steps).cast("double"))
        df = df.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")))
        parts = max(1, -(-df.count() // rows))
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.select(F.col("vec_id").cast("long"), whole.alias("vector"), F.size("embedding").alias("width"), part.alias("part"), F.lit(asks).alias("asks")), parts

    asked, blocks = ready(queries, query_rows, True)
    given, trees = ready(vectors, tree_rows, False)
    spread = lambda df, tree, block: df.select("width", tree.alias("tree"), block.alias("block"), "asks", "vec_id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = spread(asked, every(trees), F.col("part")).union(spread(given, F.col("part"), every(blocks)))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        numbers = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = best = np.zeros((0, k))
        if asks.any() and not asks.all():
            found, best = MTree(ids[~asks], numbers[~asks]).search(ids[asks], numbers[asks], k)
        query, place = np.nonzero(best > -np.inf)
        return pa.table({"query_id": ids[asks][query], "vec_id": found[query, place].astype(np.int64), "score": best[query, place].astype(np.int64)})

    near = pairs.groupBy("width", "tree", "block").applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
