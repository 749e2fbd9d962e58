"""Benchmark passages against a plain search for every phrase, on made-up texts."""

import random
import re

import numpy as np

from meteoflow.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_tables(seed=5):
    rng = random.Random(seed)
    words = lambda n: [rng.choice(["ab", "Cd", "é", "日本", "x1", "to"]) + str(rng.randrange(3)) for _ in range(n)]
    joined = lambda w: "".join(x + rng.choice([" ", ", ", "\n", "-", "  "]) for x in w)
    items = [(i, joined(words(rng.choice([3, 9, 10, 11, 25])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "... !"), (None, "ab0 ab0"), (33, items[3][1]), (3, items[3][1]), (3, "zz top"), (34, "Rare")]
    docs = []
    for i in range(60):
        body = words(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            part = (rng.choice(items)[1] or "").split(" ")
            body[rng.randrange(len(body) + 1) : 0] = part[rng.randrange(3) :]
        docs.append((i, joined(body)))
    docs += [(60, None), (61, ""), (62, "?!"), (63, items[4][1] * 30), (None, items[5][1]), (5, docs[5][1]), (64, "rare"), (65, "-ZZ\ttop.")]
    return docs, items


def plain_search(docs, items, window):
    phrases = set()
    for name, text in items:
        words = WORD.findall(lower(text))
        if name is not None and words:
            phrases |= {(str(name), *words[k : k + window]) for k in range(max(1, len(words) - window + 1))}
    found = []
    for doc_id, text in docs:
        words, hit, names = WORD.findall(lower(text)), set(), set()
        for name, *phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if words[k : k + len(phrase)] == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    names.add(name)
        found.append((doc_id, len(words), sorted(hit), sorted(names)))
    return found


def order(row):
    return str(row)


def marked(found):
    rows = found.withColumn("n_hit", D.hit_words()).collect()
    for r in rows:
        assert r.n_hit == sum(s.last - s.first + 1 for s in r.spans)
    return sorted(((r.doc_id, r.n_words, [k for s in r.spans for k in range(s.first, s.last + 1)], r["items"]) for r in rows), key=order)


def test_passages_equal_a_plain_search(spark):
    docs, items = made_up_tables()
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, items string, n_words int")
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, phrase int")
    found = D.find_passages(df, bench)
    expected = sorted(plain_search(docs, items, 10), key=order)
    assert any(hit for _, _, hit, _ in expected) and marked(found) == expected
    for r in found.collect():
        words = WORD.findall(lower(r.text))
        for s in r.spans:
            assert WORD.findall(lower(r.text[s.start : s.end])) == words[s.first : s.last + 1]
    clean = {r.doc_id: r.text for r in D.without_passages(found).collect()}
    for r in found.collect():
        left = r.text
        for s in reversed(r.spans):
            left = left[: s.start] + left[s.end :]
        assert clean[r.doc_id] == left if r.text else clean[r.doc_id] == r.text


def test_blocks_and_small_shards_find_the_same(spark, monkeypatch):
    docs, items = made_up_tables(6)
    monkeypatch.setattr(D, "BLOCK", 40)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert marked(D.find_passages(df, bench, 4)) == sorted(plain_search(docs, items, 4), key=order)


def test_phrases_across_the_border_of_a_shard(monkeypatch):
    monkeypatch.setattr(D, "SHARD", 7)
    rng = np.random.default_rng(1)
    codes = np.array([[0, 1, 2], [3, 1, 1], [0, 0, 2]])
    phrases = D.Phrases(np.array([10, 20, 30], np.uint64), codes, None, None, None)
    hashes = rng.choice(np.array([10, 20, 30, 40], np.uint64), 200, p=[0.4, 0.3, 0.2, 0.1])
    place, length, phrase = phrases.search(hashes, np.array([0, 50, 50, 200]))
    wanted = set()
    for p, row in enumerate(codes):
        words = [10 * c for c in row if c]
        for k in range(200 - len(words) + 1):
            if hashes[k : k + len(words)].tolist() == words and not k < 50 < k + len(words):
                wanted.add((k, len(words), p))
    assert set(zip(place.tolist(), length.tolist(), phrase.tolist())) == wanted


def test_suffixes_come_in_order():
    rng = np.random.default_rng(2)
    for n in (1, 2, 50, 700):
        text = np.append(np.where(rng.random(n) < 0.02, 0, rng.integers(1, 3, n)), 0)
        whole = [(c, k) if c == 0 else (c, -1) for k, c in enumerate(text.tolist())]  # zeros differ from each other
        assert D.suffix_order(text).tolist() == sorted(range(n + 1), key=lambda k: whole[k:])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert D.find_passages(docs.limit(0), bench).count() == 0
    (row,) = D.find_passages(docs, bench.limit(0)).collect()
    assert (row.n_words, row["items"], row.spans) == (3, [], [])
