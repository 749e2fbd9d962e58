"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.sinks.work import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is the smallest node reachable.

    Each round takes over the smallest label among a node's neighbours, then the label
    of its label, so that long chains shrink by half. A round's labels are a written
    table: both sides of each join are plain scans, which lets adaptive execution split
    a node with very many links.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stage(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels"
    )
    while True:
        offers = both.join(labels, both.a == labels.node).groupBy(F.col("b").alias("node")).agg(
            F.min("component").alias("offer")
        )
        nearer = stage(
            labels.join(offers, "node").select(
                "node", F.least("component", "offer").alias("component"), F.col("component").alias("before")
            ),
            "labels",
        )
        of_label = nearer.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        jumped = stage(
            nearer.join(of_label, nearer.component == of_label.label).select(
                "node", F.least("component", "beyond").alias("component"), "before"
            ),
            "labels",
        )
        labels = jumped.select("node", "component")
        if jumped.where("component <> before").isEmpty():
            return labels


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Within one task: smallest member of each item's group after joining every a[i] with b[i]."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        root = root.copy()
        np.minimum.at(root, a, b)
        while not np.array_equal(root, up := root[root]):
            root = up
    return root
