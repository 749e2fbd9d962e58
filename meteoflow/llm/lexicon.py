"""Which words mark which label: counts over labelled texts, gathered by Spark."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    """The lower-cased runs of letters in a text."""
    return set(_WORD.findall((text or "").lower()))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, label) of at most `rows` labelled documents, picked by a hash of doc_id.

    `labels` is (doc_id, label). Only the picked ids are sent to the readers of the
    texts, at most `rows` of them, so no text is shuffled.
    """
    picked = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"])
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id").select("text", "label")


def texts_with_word(sample: DataFrame) -> DataFrame:
    """(word, label, texts): how many texts of each label (text, label) hold a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((word, label) for word in distinct_words(text))
            words, labels = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(labels, batch.schema.field(1).type), pa.array(found.values(), pa.int64())],
                names=["word", "label", "texts"],
            )

    kind = sample.schema["label"].dataType.simpleString()
    counts = sample.select("text", "label").mapInArrow(count, f"word string, label {kind}, texts long")
    return counts.groupBy("word", "label").agg(F.sum("texts").alias("texts"))
