"""Toxicity scores from weak supervision: many voters, a label model, and a linear classifier."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.lexicon import distinct_words, labelled_sample, texts_with_word
from meteoflow.sinks.work import stage

LEXICONS = 12
# Ways of writing that often go with abuse, whatever the words.
PATTERNS = (
    re.compile(r"[!?]{2,}"),
    re.compile(r"\b(?:you|your|vous|votre|du|dein|tú|tu|usted)\b", re.I),
    re.compile(r"[@#$%*]{3,}"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of marker words and a constant; the score is the logistic function of their sum."""

    weights: dict[str, float]
    constant: float

    def score(self, text: str | None) -> float:
        total = self.constant + sum(self.weights[w] for w in self.weights.keys() & distinct_words(text))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 25, doubt: float = 0.02) -> np.ndarray:
    """Chance that each row is positive, from the votes (rows x voters) alone.

    Expectation-maximisation of a two-class model: the class means of a voter are its
    accuracy, and the covariance within the classes, shared by both, holds how voters
    repeat each other, so that copies of one opinion don't count twice. `doubt` keeps a
    voter that never errs in the sample from being taken as infallible.
    """
    chance = np.clip(start.astype(float), doubt, 1 - doubt)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-6, 1 - 1e-6)
        yes = chance @ votes / max(chance.sum(), 1e-9)
        no = (1 - chance) @ votes / max((1 - chance).sum(), 1e-9)
        from_yes, from_no = votes - yes, votes - no
        within = ((from_yes.T * chance) @ from_yes + (from_no.T * (1 - chance)) @ from_no) / len(votes)
        weight = np.linalg.solve(within + doubt * np.eye(votes.shape[1]), yes - no)
        logit = (votes - (yes + no) / 2) @ weight + math.log(share / (1 - share))
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return chance


def linear_classifier(
    rows: np.ndarray, features: np.ndarray, size: int, target: np.ndarray, values: np.ndarray | None = None, rounds: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets; features are (row, feature) pairs with values, one by default."""
    values = np.concatenate([np.ones(len(rows)) if values is None else values, np.ones(len(target))])
    weight, constant = np.zeros(size + 1), 0.0
    rows = np.concatenate([rows, np.arange(len(target))])
    features = np.concatenate([features, np.full(len(target), size)])
    moment, speed, penalty = np.zeros_like(weight), np.zeros_like(weight), np.full(size + 1, 1e-5)
    penalty[size] = 0
    for k in range(1, rounds + 1):
        logit = np.bincount(rows, weight[features] * values, len(target))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) / len(target)
        slope = np.bincount(features, error[rows] * values, size + 1) + penalty * weight
        moment, speed = 0.9 * moment + 0.1 * slope, 0.999 * speed + 0.001 * slope**2
        weight -= 0.1 * (moment / (1 - 0.9**k)) / (np.sqrt(speed / (1 - 0.999**k)) + 1e-9)
    constant = float(weight[size])
    return weight[:size], constant


def markers(sample: DataFrame, most: int) -> list[str]:
    """Words that texts labelled 1 hold far more often than others, the surest first.

    A word's log-odds between the labels must lie at least 2.3 standard errors above zero.
    """
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    yes, no = totals.get(1, 0), totals.get(0, 0)
    counts = texts_with_word(sample).groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("texts")).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("label") == 0, F.col("texts")).otherwise(0)).alias("no"),
    )
    odds = F.log((F.col("yes") + 0.5) / (yes - F.col("yes") + 0.5)) - F.log((F.col("no") + 0.5) / (no - F.col("no") + 0.5))
    surety = odds / F.sqrt(1 / (F.col("yes") + 0.5) + 1 / (F.col("no") + 0.5))
    best = counts.where("yes >= 2").select("word", surety.alias("surety")).where("surety >= 2.3")
    return [r.word for r in best.orderBy(F.desc("surety"), "word").limit(most).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, words: int = 2_000) -> ToxicityModel:
    """Train on at most `sample_rows` labelled documents; `labels` is (doc_id, label) with labels 0 and 1.

    The voters are lexicons (the marker words dealt into `LEXICONS` lists), text
    patterns, whether a text holds several markers, and the given label. The label
    model weighs them, and the classifier learns its posterior labels from the marker
    words in the text alone. Without labels of both kinds every text scores the share
    of label 1, or 0 without labels.
    """
    sample = stage(labelled_sample(docs, labels, sample_rows).dropDuplicates(["text"]), "sample")
    known = markers(sample, words)
    place = {word: k for k, word in enumerate(known)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "label": batch.column(1),
                "markers": pa.array([sorted(place[w] for w in place.keys() & distinct_words(t)) for t in texts], pa.list_(pa.int32())),
                "patterns": pa.array([[int(bool(p.search(t or ""))) for p in PATTERNS] for t in texts], pa.list_(pa.int32())),
            })

    got = sample.select("text", F.col("label").cast("int")).mapInArrow(read, "label int, markers array<int>, patterns array<int>").toPandas()
    given = got["label"].to_numpy(float)
    if not len(given) or not 0 < given.mean() < 1:
        share = min(max(float(given.mean()) if len(given) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel({}, math.log(share / (1 - share)))
    counts = got["markers"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(got)), counts)
    features = np.concatenate([*got["markers"], np.zeros(0, int)]).astype(int)
    lexicons = np.zeros((len(got), LEXICONS))
    lexicons[rows, features % LEXICONS] = 1
    votes = np.column_stack([given, counts > 1, lexicons, np.stack(got["patterns"])]).astype(float)
    weights, constant = linear_classifier(rows, features, len(known), label_model(votes, given))
    return ToxicityModel({word: float(w) for word, w in zip(known, weights) if abs(w) > 1e-3}, constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every row of `docs` from its whole text; predicted is 1 from 0.5 on.

    Null and empty texts get the score of a text without markers. Rows with a null or
    repeated doc_id are scored like any other. Columns other than doc_id and text are
    never looked at.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([known.value.score(text.as_py()) for text in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, unchanged, whose score is below 0.5."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known.value.score(text.as_py()) < 0.5 for text in batch.column(text_at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
