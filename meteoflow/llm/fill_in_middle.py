"""Documents rearranged for fill-in-the-middle training, and back, by piece tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = memoryview(PREFIX + SUFFIX + MIDDLE)
# Order of the parts in each form; a sentinel goes before each.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

Piece = tuple[memoryview, int, int]  # a buffer that never changes, and the bytes in it


@dataclass
class PieceTable:
    """A text as pieces of unchanging buffers; edits only touch the list of pieces."""

    pieces: list[Piece]

    @classmethod
    def of(cls, text: memoryview) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, *offsets: int) -> None:
        """Split the only piece at ascending offsets; empty pieces stay, so that n offsets give n + 1 pieces."""
        ((buffer, start, end),) = self.pieces
        edges = [start, *(start + offset for offset in offsets), end]
        self.pieces = [(buffer, low, high) for low, high in zip(edges, edges[1:])]

    def arrange(self, form: str) -> None:
        """From (prefix, middle, suffix) to the order of `form`, each part behind its sentinel."""
        part = dict(zip((PREFIX, MIDDLE, SUFFIX), self.pieces))
        self.pieces = []
        for name in FORMS[form]:
            at = bytes(SENTINELS).index(name)
            self.pieces += [(SENTINELS, at, at + len(name)), part[name]]

    def restore(self, form: str) -> None:
        """Find the sentinels of an arranged text, drop them, and put the parts back in reading order.

        No sentinel can begin within another or within a part, so the first of each kind is the one that was set.
        """
        ((buffer, start, end),) = self.pieces
        text = bytes(buffer[start:end])
        begins = [text.index(name) for name in FORMS[form]]
        part = {name: (buffer, start + low + len(name), start + high) for name, low, high in zip(FORMS[form], begins, [*begins[1:], end - start])}
        self.pieces = [part[name] for name in (PREFIX, MIDDLE, SUFFIX)]

    def parts(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield buffer[start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


def _texts(column: pa.Array) -> Iterator[memoryview]:
    for text in column.fill_null("").cast(pa.large_binary()):
        yield memoryview(text.as_buffer())


def _spelled(tables: list[PieceTable]) -> pa.Array:
    """All texts in one buffer, each written once from its pieces."""
    ends = np.cumsum([0, *(sum(end - start for _, start, end in t.pieces) for t in tables)], dtype=np.int64)
    data = b"".join(part for t in tables for part in t.parts())
    return pa.Array.from_buffers(pa.large_string(), len(tables), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 512):
            yield batch.slice(low, 512)


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Cut every text at two places and move its middle to the end, so that a model learns to fill gaps.

    Returns (doc_id, n, form, prefix_chars, middle_chars, output, output_sha256) for each
    row of `docs`, lengths in code points. `rate` per cent of the documents are rearranged,
    `suffix_first` per cent of these in the form "spm" (suffix, prefix, middle), the others
    as "psm". The rest stay "plain", and so do texts that are empty or hold a sentinel of
    their own. Cuts and form follow from `seed` and doc_id alone, so repeated ids with
    equal texts give equal outputs. A null text counts as empty, a null doc_id as an empty id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tables, rows = [], []
            for doc_id, text in zip(batch.column(1).to_pylist(), _texts(batch.column(2))):
                chance = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
                one, two, how, which = (int(chance[k : k + 8], 16) for k in range(0, 32, 8))
                begins = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)  # of each character
                n = len(begins)
                table = PieceTable.of(text)
                own = bytes(text)
                if not n or how % 100 >= rate or any(name in own for name in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None))
                else:
                    low, high = sorted((one % (n + 1), two % (n + 1)))
                    table.cut(*(int(begins[k]) if k < n else len(text) for k in (low, high)))
                    form = "spm" if which % 100 < suffix_first else "psm"
                    table.arrange(form)
                    rows.append((n, form, low, high - low))
                tables.append(table)
            counts = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            digests = pa.array([t.sha256() for t in tables], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, _spelled(tables).cast(pa.string()), digests], names=schema.names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    schema = schema.add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long")
    schema = schema.add("output", "string").add("output_sha256", "string")
    rows = docs.select("doc_id", F.col("doc_id").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, schema)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Rebuild the texts that `fill_in_middle` rearranged, from `output` and `form` alone.

    Returns the other columns with `text` and `text_sha256` in place of `output`. Plain and
    null outputs come back as they are, a null as an empty text.
    """
    kept = [c for c in arranged.columns if c not in ("output", "text", "text_sha256")]
    schema = arranged.select(*kept).schema.add("text", "string").add("text_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            *others, forms, outputs = batch.columns
            tables = []
            for form, output in zip(forms.to_pylist(), _texts(outputs)):
                table = PieceTable.of(output)
                if form in FORMS:
                    table.restore(form)
                tables.append(table)
            digests = pa.array([t.sha256() for t in tables], pa.string())
            yield pa.RecordBatch.from_arrays([*others, _spelled(tables).cast(pa.string()), digests], names=schema.names)

    return arranged.select(*kept, F.col("form").alias("_form"), F.col("output").alias("_output")).mapInArrow(run, schema)
