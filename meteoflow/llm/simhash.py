"""Near-duplicate documents by SimHash fingerprints, searched with a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.components import connected_components, joined_roots
from meteoflow.llm.words import Words, word_slices
from meteoflow.sinks.work import stage

SEED = 42
LEAF = 32
BATCH = 1 << 15


def _one_spaced(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slice with A-Z lower-cased and one space after each word; the words' new starts and ends."""
    length = words.end - words.start
    end = np.cumsum(length + 1) - 1
    start = end - length
    source = np.arange(int(end[-1]) + 1 if len(end) else 0) + np.repeat(words.start - start, length + 1)
    data = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else words.data[:0].copy()
    data[(data >= 65) & (data <= 90)] += 32
    data[end] = 32
    return data, start, end


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text over all its shingles of `shingle` words, repeats included.

    A shingle's words are lower-cased (A-Z) and joined by one space; its XXH64 has seed
    42. A bit is set when more than half of the hashes have it. A text with fewer words
    has one shingle of all of them; without words the fingerprint is zero.
    """
    found = np.zeros(len(texts), np.uint64)
    for words in word_slices(texts):
        data, start, end = _one_spaced(words)
        n = np.diff(words.of)
        count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
        at = np.cumsum(count) - count
        first = np.arange(int(count.sum())) + np.repeat(words.of[:-1] - at, count)
        last = np.minimum(first + shingle, np.repeat(words.of[1:], count)) - 1
        view = data.tobytes()
        pieces = map(view.__getitem__, map(slice, start[first].tolist(), end[last].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(first))
        some = np.flatnonzero(count)
        if len(some):
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones = np.add.reduceat(bits, at[some], axis=0, dtype=np.int64)
            majority = np.packbits(2 * ones > count[some, None], axis=1)
            found[words.rows.start + some] = majority.view(">u8").ravel()
    return found


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = fingerprints(batch.column(1), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long"
    )


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each number in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Fingerprints in Gray order under a binary tree of nodes.

    A node keeps the bits that are one in all its fingerprints and those that are zero
    in all. Two nodes that disagree on more than `most` such bits hold no pair within
    `most` bits, so the whole pair of groups is passed over.
    """

    def __init__(self, prints: np.ndarray, key: np.ndarray, most: int):
        order = np.lexsort((gray_rank(prints), key))
        self.order, self.prints, self.key, self.most = order, prints[order], key[order], most
        self.root = np.arange(len(prints))
        cuts = [np.arange(0, len(prints), LEAF)]
        while len(cuts[-1]) > 1:
            cuts.append(cuts[-1][::2])
        self.cuts = cuts[::-1]
        reduced = lambda f, x: [f.reduceat(x, c) for c in self.cuts]
        self.ones, self.zeros = reduced(np.bitwise_and, self.prints), reduced(np.bitwise_and, ~self.prints)
        self.low, self.high = reduced(np.minimum, self.key), reduced(np.maximum, self.key)

    def _union(self, a: np.ndarray, b: np.ndarray) -> None:
        self.root = joined_roots(self.root, a, b)
        self.least = [np.minimum.reduceat(self.root, c) for c in self.cuts]
        self.most_root = [np.maximum.reduceat(self.root, c) for c in self.cuts]

    def _open(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs of nodes that may hold a pair within `most` bits that isn't yet joined."""
        apart = np.bitwise_count((self.ones[level][a] & self.zeros[level][b]) | (self.zeros[level][a] & self.ones[level][b]))
        joined = (self.least[level][a] == self.most_root[level][a]) & (self.least[level][b] == self.most_root[level][b])
        joined &= self.least[level][a] == self.least[level][b]
        return (apart <= self.most) & ~joined & (self.low[level][b] <= self.high[level][a])

    def groups(self) -> np.ndarray:
        """For each given fingerprint, the index of one that stands for all it is linked with under equal keys."""
        if not len(self.prints):
            return self.root
        self._union(self.root[:0], self.root[:0])
        todo = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            if len(a) > BATCH:
                todo.append((level, a[BATCH:], b[BATCH:]))
                a, b = a[:BATCH], b[:BATCH]
            keep = self._open(level, a, b)
            a, b = a[keep], b[keep]
            if level + 1 < len(self.cuts):
                a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
                real = (a <= b) & (b < len(self.cuts[level + 1]))
                nearest = np.argsort((b - a)[real], kind="stable")
                todo.append((level + 1, a[real][nearest], b[real][nearest]))
            elif len(a):
                self._compare(a, b)
        out = np.empty_like(self.root)
        out[self.order] = self.order[self.root]
        return out

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        step = np.arange(LEAF)
        for low in range(0, len(a), 1 << 11):
            x, y = a[low : low + (1 << 11), None] * LEAF + step, b[low : low + (1 << 11), None] * LEAF + step
            last = len(self.prints) - 1
            left, right = np.minimum(x, last)[:, :, None], np.minimum(y, last)[:, None, :]
            near = np.bitwise_count(self.prints[left] ^ self.prints[right]) <= self.most
            near &= (self.key[left] == self.key[right]) & (left < right)
            pair, i, j = np.nonzero(near)
            self._union(left[pair, i, 0], right[pair, 0, j])


def key_masks(blocks: int, most: int) -> list[int]:
    """Masks of which every pair within `most` bits agrees on at least one.

    The 64 bits fall into `blocks` blocks; `most` differing bits leave at least
    `blocks - most` of them equal.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - most)]


def near_groups(prints: DataFrame, most: int, bucket: int = 1024) -> DataFrame:
    """(node, component): groups of the fingerprints `prints` (node, bits) linked within `most` bits.

    Nodes without a link are left out. Fingerprints meet in one task for each mask on
    which they agree. The masks widen as the table grows, so that a bucket of random
    fingerprints keeps about `bucket` members; no mask loses a pair. A task passes on
    one link for each member of its groups, never all pairs.
    """
    total = max(1, prints.count())
    blocks = most + 1
    while blocks < 2 * most and total >> (64 * (blocks - most) // blocks) > bucket:
        blocks += 1
    masks = key_masks(blocks, most)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(
        "node", "bits", F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("same")) for k, m in enumerate(signed)])).alias("key")
    ).select("node", "bits", F.xxhash64("key.mask", "key.same").alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not parts:
            return
        node, bits, key = map(np.concatenate, zip(*parts))
        stands = GrayIndex(bits.view(np.uint64), key, most).groups()
        linked = stands != np.arange(len(stands))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[stands[linked]])], names=["a", "b"])

    return connected_components(keyed.repartition("key").mapInArrow(run, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Fingerprint, group and group size of every document.

    Documents whose fingerprints differ in at most `most` bits are linked;
    `component_id` is the smallest doc_id reachable over links, the document's own
    included. Null and empty texts have fingerprint zero and link like any other. Rows
    with a null doc_id keep their fingerprint and get a null component. Equal
    fingerprints are merged before the search, so thousands of copies cost as much as
    one. Columns other than doc_id and text are ignored.
    """
    prints = stage(with_fingerprints(docs, shingle), "fingerprints")
    nodes = stage(prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")), "nodes")
    groups = near_groups(nodes, most)
    named = stage(
        nodes.join(groups, "node", "left").select(F.col("bits").alias("same"), F.coalesce("component", "node").alias("component_id")), "named"
    )
    return prints.join(named, F.col("bits") == F.col("same"), "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
