"""Toxicity, quality and mixing on the shared tables and on odd rows."""

import pytest
from pyspark.sql import functions as F

from meteoflow.llm import queries as Q
from meteoflow.llm.mixing import fit_mixture, mix, mixing_rates
from meteoflow.llm.quality import fit_quality, score_quality
from meteoflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

ODD = "doc_id long, text string, lang string, score int"


def auc(scored, label):
    good, bad = (scored.score[scored[label] == k].to_numpy() for k in (1, 0))
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = Q.document_toxicity(spark, root).join(Q.table(spark, root, "labels"), "doc_id").where("held_out").toPandas()
    assert auc(scored, "toxic") > 0.95
    assert (scored.predicted[scored.toxic == 0] == 0).mean() > 0.99


def test_quality_without_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = Q.document_quality(spark, root).join(Q.table(spark, root, "labels"), "doc_id").toPandas()
    assert auc(scored, "quality") > 0.97
    assert scored.keep[scored.quality == 1].mean() > 0.98


def test_odd_rows_are_scored(spark):
    odd = spark.createDataFrame([(None, None, None, 1), (1, "", "en", 2), (1, "", "en", 2), (2, "word " * 50000, None, 3)], ODD)
    labels = spark.createDataFrame([(1, 1), (7, None)], "doc_id long, label int")
    for docs in (odd, odd.limit(0)):
        model = fit_toxicity(docs, labels)
        assert score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
        assert drop_toxic(docs, model).columns == docs.columns
        assert score_quality(docs, fit_quality(docs)).where("score BETWEEN 0 AND 1").count() == docs.count()
        assert mixing_rates(docs).where("rate >= 0").count() == docs.count()


def test_a_rare_language_gets_its_weight(spark):
    # Made-up texts: 3,000 of one language and 3 of another.
    common, rare = "the cat sat on a mat with {} dogs and more", "der hund und die katze sind {} im haus"
    few = (17, 1717, 2917)
    rows = [(k, (rare if k in few else common).format("x" * (k % 7 + 1)), "de" if k in few else "en") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = {r.doc_id: r for r in mixing_rates(docs, weights={"en": 0.9, "de": 0.1}, sample_rows=200).collect()}
    assert all(r.domains["de" if k in few else "en"] > 0.9 for k, r in rates.items())
    assert min(rates[k].rate for k in few) > 50 * max(r.rate for k, r in rates.items() if k not in few)
    with pytest.raises(ValueError):
        mixing_rates(docs, weights={"en": 0.9, "fr": 0.1})


def test_rates_meet_the_targets_and_keep_every_document(spark, data_dir):
    docs = Q.table(spark, f"{data_dir}/sf0.01", "documents")
    weights = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rates = mixing_rates(docs, weights=weights).select(F.explode("domains").alias("domain", "share"), "tokens", "rate")
    totals = {r.domain: r.n for r in rates.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("share") * F.col("rate")).alias("n")).collect()}
    for domain, weight in weights.items():
        assert abs(totals[domain] / sum(totals.values()) - weight) < 0.01
    mixture, _ = fit_mixture(docs, least=1.0)
    mixed = mix(docs, mixture)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count() < mixed.count()
