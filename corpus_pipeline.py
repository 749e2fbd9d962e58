"""From raw documents to token ids: a corpus pipeline of five stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame, which is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import queries as Q
from meteoflow.llm.mixing import fit_mixture, mix
from meteoflow.llm.pieces import encode_pieces
from meteoflow.llm.simhash import simhash_groups
from meteoflow.llm.toxicity import drop_toxic, fit_toxicity
from meteoflow.llm.window_dedup import remove_repeated_windows
from meteoflow.sinks.work import stage


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, fit_toxicity(docs, Q.training_labels(spark, root)))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    others = simhash_groups(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = remove_repeated_windows(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mixed_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents until the languages have their target weights; none is left out."""
    mixture, _ = fit_mixture(docs, "lang", least=1.0)
    return mix(docs, mixture)


def as_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return encode_pieces(docs, Q.piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("language mixture", mixed_languages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`, each written and read again."""
    docs = Q.table(spark, root, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, root), "corpus")
    return docs
