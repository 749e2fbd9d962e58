"""Document rates that bring the domains of a corpus to target weights."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.lexicon import distinct_words, texts_with_word
from meteoflow.llm.workers import frugal
from meteoflow.sinks.work import stage


def domain_word_scores(labelled: DataFrame, words: int = 1_000) -> tuple[list[str], dict[str, np.ndarray]]:
    """Domains of the labelled texts (text, label), and each known word's log-chance in each of them.

    The `words` most common words of each domain are known. A domain of few texts leans
    on how common a word is in the others, so that it doesn't draw texts by knowing little.
    """
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    domains = sorted(totals)
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(domains)))
    table = stage(texts_with_word(labelled), "words")
    known = {row.word for d in domains for row in table.where(F.col("label") == d).orderBy(F.desc("texts"), "word").limit(words).collect()}
    place = {domain: at for at, domain in enumerate(domains)}
    picked = labelled.sparkSession.createDataFrame([(word,) for word in sorted(known)], "word string")
    for row in table.join(F.broadcast(picked), "word").collect():
        counts[row.word][place[row.label]] = row.texts
    sizes = np.array([totals[d] for d in domains], float)
    return domains, {w: np.log((n + (n / sizes).mean()) / (sizes + 1)) for w, n in sorted(counts.items())}


def domain_posteriors(docs: DataFrame, domains: list[str], scores: dict[str, np.ndarray], evidence: int = 20) -> DataFrame:
    """`docs` with `_tokens`, the words of each text, and `_domain`, its chance to belong to each domain.

    Known words vote with their log-chances. Words of one text aren't independent, so
    together they weigh no more than `evidence` words; texts that mix domains keep a
    share in each. A text without known words belongs to all domains alike.
    """
    known = docs.sparkSession.sparkContext.broadcast(({w: k for k, w in enumerate(scores)}, np.array([*scores.values()]).reshape(-1, len(domains))))
    text_at = docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField("_tokens", T.LongType()), T.StructField("_domain", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, table = known.value
        for batch in batches:
            tokens, chances = [], np.zeros((len(batch), len(domains)))
            for row, text in enumerate(batch.column(text_at)):
                text = text.as_py() or ""
                tokens.append(len(text.split()))
                if found := [place[w] for w in place.keys() & distinct_words(text)]:
                    chances[row] = table[found].sum(axis=0) * min(1.0, evidence / len(found))
            chances = np.exp(chances - chances.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            ends = pa.array(np.arange(len(batch) + 1) * len(domains), pa.int32())
            shares = pa.ListArray.from_arrays(ends, pa.array(chances.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64()), shares], names=schema.names)

    return docs.mapInArrow(frugal(run), schema)


def fit_rates(docs: DataFrame, weights: list[float] | None, power: float = 0.7, total: float | None = None, least: float = 0.0, rounds: int = 20) -> Column:
    """The rate of each document as an expression over (_tokens, _domain).

    Least squares by projected gradient: the rates start at one, and each round moves
    them against the gap between expected and wanted tokens of every domain, then lifts
    those below `least` to it. One aggregation a round finds the gap; the step, scaled
    by the small matrix of how domains overlap, is all that returns to the documents. So
    the rates need no table of their own: the expression repeats the steps.

    `weights` are the domains' shares; by default the shares of the corpus to `power`,
    which favours small domains. `total` is the tokens wanted in all; by default the
    least total at which no domain has to lose any.
    """
    size = len((docs.select("_domain").first() or [[]])[0])
    part = [F.col("_domain")[k] for k in range(size)]
    overlap = [F.sum(F.col("_tokens") * a * b) for a in part for b in part]
    sums = docs.select(*[F.sum(F.col("_tokens") * a) for a in part], *overlap).first() if size else []
    sums = np.array([x or 0 for x in sums], float)
    now, overlap = sums[:size], sums[size:].reshape(size, size)
    if now.sum() <= 0:
        return F.lit(max(1.0, least))
    share = np.array(weights, float) if weights else (now / now.sum()) ** power
    share = share / share.sum()
    if total is None:
        total = max(n / s for n, s in zip(now, share) if s > 0)
    want = total * share
    inverse = np.linalg.pinv(overlap)
    rate = F.lit(1.0)
    for _ in range(rounds):
        step = inverse @ (want - now)
        moved = reduce(lambda x, y: x + y, [F.lit(float(s)) * p for s, p in zip(step, part)], rate)
        rate = F.greatest(F.lit(float(least)), moved)
        now = np.array(docs.select(*[F.sum(F.col("_tokens") * rate * p) for p in part]).first(), float)
        if np.abs(want - now).sum() <= 1e-4 * total:
            break
    return rate


@dataclass(frozen=True)
class Mixture:
    """What brings a corpus to its targets: how to tell the domains, and the rate for (_tokens, _domain)."""

    domains: list[str]
    scores: dict[str, np.ndarray]
    rate: Column


def fit_mixture(
    docs: DataFrame, domain: str = "lang", weights: dict[str, float] | None = None, *, total: float | None = None, least: float = 0.0, sample_rows: int = 5_000
) -> tuple[Mixture, DataFrame]:
    """Fit rates to all rows of `docs`; also returns (doc_id, _tokens, _domain) of each, already computed.

    The domains are all values of the column `domain`. A classifier learns them from about
    `sample_rows` rows, picked by hash in equal parts from each domain, but 100 of each
    where it has as many, and gives every text, labelled or not, a share in each.
    `weights` gives a weight for each domain (absent: 0), and may name only domains that
    have a text; see `fit_rates` for the defaults. Without a labelled row all texts share
    one nameless domain.
    """
    labelled = docs.select(F.col("text").cast("string").alias("text"), F.col(domain).cast("string").alias("label"), "doc_id")
    labelled = labelled.where("label IS NOT NULL AND text IS NOT NULL")
    labelled = labelled.withColumn("luck", F.xxhash64("doc_id", "text"))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("texts"), F.min("luck").alias("least")).collect()
    if missing := sorted(set(weights or ()) - {r.label for r in sizes}):
        raise ValueError(f"no text has the domains {missing}, so they can't get their weights")
    each = max(100, math.ceil(sample_rows / max(len(sizes), 1)))
    # The row of the least hash is always in, so no domain is without one.
    limits = [(r.label, max(r.least, min(2**64 - 1, 2**64 * each // r.texts) - 2**63)) for r in sizes]
    limits = docs.sparkSession.createDataFrame(limits, "label string, most long")
    sample = labelled.join(F.broadcast(limits), "label").where("luck <= most")
    domains, scores = domain_word_scores(stage(sample.select("text", "label"), "sample"))
    domains = domains or [""]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    shares = stage(domain_posteriors(texts, domains, scores).drop("text"), "domains")
    given = [weights.get(d, 0.0) for d in domains] if weights else None
    return Mixture(domains, scores, fit_rates(shares, given, total=total, least=least)), shares


def mixing_rates(docs: DataFrame, domain: str = "lang", weights: dict[str, float] | None = None, **options: float) -> DataFrame:
    """(doc_id, tokens, domains, rate) for every row of `docs`: how often to repeat it in the mixture.

    `domains` maps each domain to the text's share in it. The rates are those nearest to
    one whose expected tokens in each domain match the targets. Null and empty texts have
    no tokens and an even share in every domain. Options are those of `fit_mixture`.
    """
    mixture, shares = fit_mixture(docs, domain, weights, **options)
    names = F.array(*[F.lit(d) for d in mixture.domains])
    return shares.select("doc_id", F.col("_tokens").alias("tokens"), F.map_from_arrays(names, "_domain").alias("domains"), mixture.rate.alias("rate"))


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of `docs`, each repeated as often as its rate says, in expectation.

    The part of a rate below a whole number becomes a copy or none by a hash of doc_id,
    the same whenever it is computed.
    """
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    counted = domain_posteriors(docs, mixture.domains, mixture.scores).withColumn("_copies", F.floor(mixture.rate + luck).cast("int"))
    return counted.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
