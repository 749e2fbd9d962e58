"""Text quality without labels: heuristic labellers, their estimated accuracies, and a hashed linear scorer."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.toxicity import linear_classifier

BUCKETS = 1 << 14
GOOD, BAD, SILENT = 0, 1, 2
# Each byte's class: digit, capital, small letter (all bytes beyond ASCII count as such), white space, or itself.
_SHAPES = bytes(48 if 48 <= b < 58 else 65 if 65 <= b < 91 else 97 if b > 127 or 97 <= b < 123 else b for b in range(256))
_PLAIN = re.compile(r"(?<!\S)[(\"'«“¿¡]?[^\W_]+[.,;:!?)\"'»”]*(?!\S)")
_SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()\-–—’“”«»¿¡]")


def votes(text: str) -> list[int]:
    """What each heuristic labeller says of a text.

    They overlap. All but the last look for one fault each and are silent without it, as
    a text free of one fault may have others; the last looks for plain prose.
    """
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line]
    plain = len(_PLAIN.findall(text))
    faults = [
        len(_SYMBOLS.findall(text)) / n >= 0.3,
        sum(map(str.isupper, words)) / n >= 0.5 and n >= 5,
        (text.count("!") + text.count("?")) / n >= 0.4,
        sum(map(eq, words, words[1:])) / n >= 0.3,  # the same word twice running
        1 - len(set(words)) / n >= 0.8 and n >= 50,  # few different words
        abs(sum(map(len, words)) / n - 6) >= 6,  # words too short or too long on average
        1 - len(set(lines)) / max(len(lines), 1) >= 0.5,
        len(words) - plain >= 0.5 * n,  # mostly other things than words
    ]
    prose = plain >= 0.8 * n and not any(faults)
    return [*(BAD if fault else SILENT for fault in faults), GOOD if prose else SILENT]


def features(text: str) -> dict[int, float]:
    """Hashed shares of word shapes: the classes of a word's first and last characters, and whether it repeats the one before."""
    words = text.encode().translate(_SHAPES).split()
    n = max(len(words), 1)
    counts = Counter([w[:1] + w[-3:] for w in words])
    plain = text.split()
    found = {zlib.crc32(shape) % BUCKETS: count / n for shape, count in counts.items()}
    found[zlib.crc32(b"again") % BUCKETS] = sum(map(eq, plain, plain[1:])) / n
    return found


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        total = self.constant + sum(self.weights[k] * share for k, share in features(text or "").items())
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def labeller_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that a text with each pattern of votes is bad, by expectation-maximisation.

    Each labeller has, for good and for bad texts, its own chances of each answer, which
    are estimated together with the texts' unknown labels. At the start, any vote
    for "bad" makes a text bad.
    """
    said = patterns[:, :, None] == np.arange(3)
    bad = np.where((patterns == BAD).any(axis=1), 0.95, 0.05)
    for _ in range(rounds):
        mass = np.stack([counts * (1 - bad), counts * bad])
        answer = (np.einsum("cp,pva->cva", mass, said) + 1) / (mass.sum(axis=1)[:, None, None] + 3)
        share = (mass.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(share)[:, None] + np.einsum("pva,cva->cp", said, np.log(answer))
        bad = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return bad


def fit_quality(docs: DataFrame, sample_rows: int = 5_000) -> QualityModel:
    """Estimate the labellers on all rows of `docs`, then train the scorer on about `sample_rows`, picked by hash.

    No given label is used. An empty table gives a model that scores every text 0.5.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = Counter(bytes(votes(text.as_py())) for text in batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([*said], pa.binary()), pa.array(said.values(), pa.int64())], names=["votes", "texts"])

    answers = texts.select("text").mapInArrow(judge, "votes binary, texts long").groupBy("votes").agg(F.sum("texts").alias("texts")).toPandas()
    total = int(answers["texts"].sum()) if len(answers) else 0
    if not total:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    patterns = np.array([list(v) for v in answers["votes"]])
    bad = dict(zip(map(bytes, answers["votes"]), labeller_model(patterns, answers["texts"].to_numpy(float))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text.as_py() for text in batch.column(0)]
            found = [features(text) for text in rows]
            yield pa.RecordBatch.from_pydict({
                "good": pa.array([1 - bad[bytes(votes(text))] for text in rows], pa.float64()),
                "at": pa.array([[*f] for f in found], pa.list_(pa.int32())),
                "share": pa.array([[*f.values()] for f in found], pa.list_(pa.float64())),
            })

    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(min(1.0, sample_rows / total) * 1_000_000)
    sample = texts.where(F.coalesce(picked, F.lit(False))).select("text").mapInArrow(read, "good double, at array<int>, share array<double>").toPandas()
    if not len(sample):
        return QualityModel(np.zeros(BUCKETS), 0.0)
    rows = np.repeat(np.arange(len(sample)), sample["at"].map(len))
    at, share = np.concatenate([*sample["at"]]).astype(int), np.concatenate([*sample["share"]])
    return QualityModel(*linear_classifier(rows, at, BUCKETS, sample["good"].to_numpy(), share, rounds=200))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, keep) of every row of `docs`: the chance that its whole text is good; kept from 0.5 on.

    Null and empty texts get the model's constant. Rows with a null or repeated doc_id are
    scored like any other.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([known.value.score(text.as_py()) for text in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= 0.5)], names=["doc_id", "score", "keep"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, keep boolean")
