"""Rearranged documents against a plain version of the rule, and back to the exact texts."""

import hashlib

from meteoflow.llm.fill_in_middle import fill_in_middle, restore_texts

# Made-up texts, some with sentinels or parts of them.
TEXTS = [None, "", "a", "ab", "<P", "S>", "x<S>y", "<M>", "naïve 日本語 text 🙂 here", "<" * 9, "P><S" * 5, "é" * 4, "long " * 5000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_arranged_by_the_rule_and_restored(spark):
    docs = [(i, TEXTS[i % len(TEXTS)]) for i in range(400)] + [(8, TEXTS[8])]
    df = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], "doc_id long, text string, output string, n int, _form int")
    arranged = fill_in_middle(df)
    rows = arranged.collect()
    assert len(rows) == len(docs) and {r.form for r in rows} == {"plain", "psm", "spm"}
    text = dict(docs)
    for r in rows:
        expected = plain_version(r.doc_id, text[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.output_sha256 == sha(r.output)
    for r in restore_texts(arranged).collect():
        assert r.text == (text[r.doc_id] or "") and r.text_sha256 == sha(r.text)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, None)], "doc_id long, text string")
    assert sorted(r.text for r in restore_texts(fill_in_middle(docs)).collect()) == ["", "some words"]
    assert fill_in_middle(docs.limit(0)).count() == 0
