"""Removal of passages that an earlier document already holds, word window by word window."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.words import Words, mixed, run_hashes, word_hashes, word_slices
from meteoflow.llm.workers import frugal
from meteoflow.sinks.work import stage

ROWS = 2
LARGEST = 28  # log2 of the counters in a row of the first sketch at most; the one behind it has a fourth of them
CHUNK = 1 << 19  # bytes of a bit array that are merged together
FLUSH = 1 << 19
WHOLE = -1  # in place of a window's position: all windows of the document


def sketch_levels(docs: DataFrame) -> tuple[int, int]:
    """log2 of the counters in a row of both sketches: more counters than windows, up to a fixed bound."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first().bytes or 0
    least = (8 * CHUNK).bit_length() - 1
    first = min(LARGEST, max(least, (size // 4).bit_length()))
    return first, max(least, first - 2)


class CountMin:
    """A count-min sketch whose counters stop at two, as only "once" and "again" matter.

    Each of the `ROWS` rows has 2**bits counters, held as two bit arrays. Counts are never too low, so no repeated window is
    missed; a fuller sketch only lets more single windows through.
    """

    def __init__(self, bits: int) -> None:
        self.once = np.zeros((ROWS, (1 << bits) // 8), np.uint8)
        self.again = np.zeros_like(self.once)

    def add(self, hashes: np.ndarray) -> None:
        for row in range(ROWS):
            cells = np.sort(_cells(hashes, self.once, row))
            twice = cells[1:][cells[1:] == cells[:-1]]
            _set(self.again[row], np.concatenate([cells[_has(self.once[row], cells)], twice]))
            _set(self.once[row], cells)

    def chunks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        once, again = self.once.reshape(-1, CHUNK), self.again.reshape(-1, CHUNK)
        for k in range(len(once)):
            if once[k].any():
                yield k, once[k], again[k]


def _cells(hashes: np.ndarray, table: np.ndarray, row: int) -> np.ndarray:
    """The counter of each hash in a row of a sketch; sketches of other sizes deal anew."""
    cells = 8 * table.shape[1]
    return (mixed(hashes + np.uint64(cells + row)) & np.uint64(cells - 1)).astype(np.uint32)


Packed = tuple[int, dict[int, bytes]]  # log2 of the counters in a row, and compressed chunks of bits


def unpacked(sketches: list[Packed]) -> list[np.ndarray]:
    """For each sketch, the bits of its counters above one."""
    found = []
    for bits, chunks in sketches:
        again = np.zeros((ROWS, (1 << bits) // 8), np.uint8)
        for chunk, packed in chunks.items():
            again.reshape(-1, CHUNK)[chunk] = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
        found.append(again)
    return found


def estimated_repeated(hashes: np.ndarray, sketches: list[np.ndarray]) -> np.ndarray:
    """Which windows all rows of all sketches count more than once."""
    some = np.ones(len(hashes), bool)
    for again in sketches:
        for row in range(ROWS):
            some[some] = _has(again[row], _cells(hashes[some], again, row))
    return some


def _has(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 == 1


def _set(bits: np.ndarray, cells: np.ndarray) -> None:
    if len(cells):
        cells = np.sort(cells)
        byte = cells >> np.uint32(3)
        new = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]]))
        bits[byte[new]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint32(7)).astype(np.uint8), new)


def sketched(rows: DataFrame, bits: int, hashes: Callable[[], Callable[[pa.RecordBatch], Iterator[np.ndarray]]]) -> Packed:
    """Count hashed items of `rows` and return which counters are above one.

    `hashes` gives each task a function from a batch to its items' hashes. Every task
    sketches all the files it reads and hands on its sketch in compressed chunks, which
    are merged chunk by chunk. There are at most four tasks for each core of the cluster,
    so the number of sketches doesn't grow with the corpus. The merged bits take
    ROWS * 2**bits / 8 bytes at most, and stay compressed on their way.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size, hashed = CountMin(bits), [], 0, hashes()
        for batch in batches:
            for part in hashed(batch):
                waiting.append(part)
                size += len(waiting[-1])
                if size >= FLUSH:
                    counts.add(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            counts.add(np.concatenate(waiting))
        press = zstandard.ZstdCompressor(level=1).compress
        for chunk, once, again in counts.chunks():
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "once": [press(once.tobytes())], "again": [press(again.tobytes())]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        unpack = lambda x: np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8).copy()
        for batch in batches:
            for row in batch.to_pylist():
                once, again = unpack(row["once"]), unpack(row["again"])
                if row["chunk"] in merged:
                    seen, twice = merged[row["chunk"]]
                    twice |= again | (seen & once)
                    seen |= once
                else:
                    merged[row["chunk"]] = once, again
        for chunk, (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "again": [zstandard.ZstdCompressor(level=1).compress(twice.tobytes())]})

    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    sketches = rows.coalesce(tasks).mapInArrow(frugal(sketch), "chunk long, once binary, again binary")
    merged = sketches.repartition("chunk").mapInArrow(frugal(merge), "chunk long, again binary")
    return bits, {row.chunk: bytes(row.again) for row in merged.toLocalIterator()}


def repeated_windows(docs: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """(doc_id, at): first words of the windows whose words also start in a document with a smaller doc_id.

    `firsts` (doc_id) are the documents to look at; the rest are exact copies of them. A
    sketch of their ids tells most others apart without a join; one that slips through
    changes nothing.

    Only windows that the sketches estimate as repeated leave the passes over the texts.
    The second sketch counts what the first lets through, so that few single windows are
    left. The rest is grouped exactly, by 96 bits of hash. A window shared by very many
    documents is reduced to its smallest doc_id before it is shuffled, and joined back
    as one row; adaptive execution can split that join. The candidates are found anew for
    either side of it, which costs less than storing them.
    """
    context = docs.sparkSession.sparkContext
    levels = sketch_levels(docs)
    id_hashes = lambda column: mixed(column.to_numpy().view(np.uint64))
    # Each id counts twice, so that its counters are above one.
    chosen = context.broadcast([sketched(firsts, levels[-1], lambda: lambda batch: iter([np.repeat(id_hashes(batch.column(0)), 2)]))])
    docs = docs.where("doc_id IS NOT NULL")

    def slices(batch: pa.RecordBatch, ids: list[np.ndarray]) -> Iterator[tuple[np.ndarray, Words]]:
        for low in range(0, len(batch), 512):
            part = batch.slice(low, 512)
            part = part.filter(pa.array(estimated_repeated(id_hashes(part.column(0)), ids)))
            for words in word_slices(part.column(1)):
                yield part.column(0).to_numpy()[words.rows], words

    sketches: list[Packed] = []
    for bits in levels:
        before = context.broadcast([*sketches])

        def hashes() -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
            ids, known = unpacked(chosen.value), unpacked(before.value)

            def of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
                for _, words in slices(batch, ids):
                    found = run_hashes(word_hashes(words), words.of, window, 0)[1]
                    yield found[estimated_repeated(found, known)]

            return of

        sketches.append(sketched(docs, bits, hashes))
    packed = context.broadcast(sketches)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = unpacked(chosen.value), unpacked(packed.value)
        for batch in batches:
            for doc_ids, words in slices(batch, ids):
                single = word_hashes(words)
                start, hashes = run_hashes(single, words.of, window, 0)
                some = estimated_repeated(hashes, known)
                if some.any():
                    check = run_hashes(single, words.of, window, 1)[1][some]
                    text = np.searchsorted(words.of, start[some], "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(hashes[some].view(np.int64)),
                            pa.array(doc_ids[text]),
                            pa.array((check >> np.uint64(32) << np.uint64(32)).view(np.int64) + start[some] - words.of[text]),
                        ],
                        names=["hash", "doc_id", "place"],  # place: 32 more bits of hash, then the first word's position
                    )

    found = docs.mapInArrow(frugal(candidates), "hash long, doc_id long, place long")
    check = F.shiftright("place", 32)
    shared = found.groupBy("hash", check.alias("check")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = stage(shared.where("first < last").drop("last"), "shared")
    return found.join(shared, "hash").where((check == F.col("check")) & F.expr("doc_id > first")).select(
        "doc_id", F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("at")
    )


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word that lies in a window already held by a document with a smaller doc_id.

    Returns the columns of `docs` with `text` reduced to the kept words joined by one
    space where something was removed and as it was elsewhere, and with `n_words`,
    `n_removed` and `kept_sha256` (of the kept words joined by one space). Windows are
    judged on the given texts, not on what is left of them. A null or empty text has no
    words; a text shorter than the window loses none. Equal texts lose all words but for
    the one with the smallest doc_id. A row with a null doc_id is left alone. Rows that
    share a doc_id count as one document, whose removed places are those of any of them.
    """
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    same = texts.select("doc_id", F.md5("text").alias("same"))
    firsts = stage(same.groupBy("same").agg(F.min("doc_id").alias("first")), "firsts")
    copies = same.join(firsts, "same").where("doc_id > first").select("doc_id", F.lit(WHOLE).alias("at"))
    places = repeated_windows(texts, firsts.select("first"), window).union(copies)
    places = places.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("at").alias("_at"))
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_sha256")]
    joined = docs.select(*columns).join(places, docs.doc_id == places._of, "left").drop("_of")
    schema = docs.select(*columns).schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    text_at = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept_columns, at = batch.columns
            texts, places = kept_columns[text_at], at.to_pylist()
            new, n_words, n_removed, digests = [], [], [], []
            for words in word_slices(texts):
                for k in range(len(words.of) - 1):
                    row = words.rows.start + k
                    start, end = words.start[words.of[k] : words.of[k + 1]], words.end[words.of[k] : words.of[k + 1]]
                    keep = np.ones(len(start), bool)
                    if places[row]:
                        cover = np.zeros(len(start) + window + 1, np.int64)
                        first = np.array(places[row])
                        if first.min() == WHOLE:
                            first = np.arange(max(0, len(start) - window + 1))
                        first = first[first < len(start)]
                        cover[first] += 1
                        cover[first + window] -= 1
                        keep = np.cumsum(cover)[: len(start)] == 0
                    text = _joined(words.data, start[keep], end[keep])
                    removed = int(len(keep) - keep.sum())
                    n_words.append(len(keep))
                    n_removed.append(removed)
                    digests.append(hashlib.sha256(text).hexdigest())
                    new.append(text.decode() if removed else texts[row].as_py())
            kept_columns[text_at] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*kept_columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())], names=schema.names
            )

    return joined.mapInArrow(frugal(cut), schema)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    """The given words joined by one space."""
    if not len(start):
        return b""
    begin, stop = int(start[0]), int(end[-1])
    edges = np.zeros(stop - begin + 2, np.int8)
    edges[start - begin] += 1
    edges[end - begin + 1] -= 1  # each word and the byte behind it
    keep = np.cumsum(edges[: stop - begin]) > 0
    part = data[begin:stop].copy()
    part[end[:-1] - begin] = 32
    return part[keep].tobytes()
