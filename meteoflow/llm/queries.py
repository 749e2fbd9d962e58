"""The operators of this package over the tables below a folder, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.decontamination import find_passages, hit_words
from meteoflow.llm.fill_in_middle import fill_in_middle, restore_texts
from meteoflow.llm.main_text import extract_main_text
from meteoflow.llm.mixing import mixing_rates
from meteoflow.llm.near_vectors import vector_groups
from meteoflow.llm.pieces import encode_pieces
from meteoflow.llm.quality import fit_quality, score_quality
from meteoflow.llm.simhash import simhash_groups
from meteoflow.llm.top_products import top_products
from meteoflow.llm.toxicity import fit_toxicity, score_toxicity
from meteoflow.llm.window_dedup import remove_repeated_windows

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, label): toxicity labels of the documents that aren't held out."""
    return table(spark, root, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def language_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Repetition rates that lift the smaller languages of `documents`, each to its share to the power 0.7."""
    return mixing_rates(table(spark, root, "documents"), "lang")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document and its three best segmentations."""
    return encode_pieces(table(spark, root, "documents"), piece_model())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from training."""
    docs = table(spark, root, "documents")
    model = fit_toxicity(docs, training_labels(spark, root))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words kept after removing passages of 13 words or more that an earlier one holds."""
    cut = remove_repeated_windows(table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document over four-word shingles, and its group within four bits."""
    return simhash_groups(table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings of each label at a cosine of 0.98 or more."""
    return vector_groups(table(spark, root, "embeddings"))


def best_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt without labels."""
    docs = table(spark, root, "documents")
    return score_quality(docs, fit_quality(docs))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, root, "pages"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words that lie in a ten-word passage of `benchmark`, and the items they come from."""
    found = find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def gap_filling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    restored = restore_texts(fill_in_middle(table(spark, root, "documents")))
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256")
    return restored.select(*columns, F.col("text_sha256").alias("restored_sha256"))
