"""Repeated passages and SimHash groups against plain versions of both, on made-up texts."""

import hashlib
import random
import re

import numpy as np
import xxhash

from meteoflow.llm.simhash import GrayIndex, key_masks, simhash_groups
from meteoflow.llm.window_dedup import remove_repeated_windows

WORD = re.compile(r"[^ \t-\r]+")


def texts():
    rng = random.Random(1)
    words = lambda n: [rng.choice(["ab", "cd", "Ef", "gé", "hi", "日本", "k", "lm", "no,", "p"]) + str(rng.randrange(40)) for _ in range(n)]
    shared, found = words(30), []
    for i in range(40):
        body = words(rng.randrange(5, 60))
        found.append((i, rng.choice([" ", "\n", " \t "]).join(body + shared[: rng.randrange(31)] + words(3))))
    found += [(50 + i, found[i][1]) for i in range(5)]
    found += [(60, None), (61, ""), (62, "  \n"), (63, "x"), (64, "same " * 40), (65, "same " * 30), (None, found[0][1]), (3, found[3][1])]
    return found


def test_repeated_windows_go_from_later_documents(spark):
    rows = texts()
    first, expected = {}, {}
    for i, text in sorted((i, t or "") for i, t in rows if i is not None):
        words = WORD.findall(text)
        covered = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                covered[k : k + 13] = [True] * 13
        kept = " ".join(w for w, gone in zip(words, covered) if not gone)
        expected[i] = (len(words), sum(covered), hashlib.sha256(kept.encode()).hexdigest())
    df = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, at string, n_words int")
    got = remove_repeated_windows(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got if r.doc_id is not None} == expected
    assert [r.n_removed for r in got if r.doc_id is None] == [0]
    assert remove_repeated_windows(df.limit(0)).count() == 0


def fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    """Smallest index reachable over pairs within `most` bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= most and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_simhash_groups(spark):
    rows = sorted({(i, t) for i, t in texts() if i is not None}, key=lambda r: r[0])
    prints = [fingerprint(t) for _, t in rows]
    root = plain_groups(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark.createDataFrame([*rows, (None, "x")], "doc_id long, text string")).collect()}
    assert got.pop(None) == (f"{fingerprint('x'):016x}", None)
    assert got == {i: (f"{p:016x}", rows[r][0]) for (i, _), p, r in zip(rows, prints, root)}


def test_gray_index_finds_every_near_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 300)).astype(np.uint64)
    prints = np.concatenate([base, base[:200] ^ flips[0, :200], base ^ flips[0] ^ flips[1] ^ flips[2], np.full(5, base[0])])
    found = GrayIndex(prints, np.zeros(len(prints), np.int64), 4).groups()
    wanted = plain_groups([int(p) for p in prints], 4)
    assert len(set(zip(found.tolist(), wanted))) == len(set(wanted)) == len(set(found.tolist()))


def test_masks_share_one_block_for_every_pair():
    rng = random.Random(3)
    for blocks in (5, 6, 8):
        masks = key_masks(blocks, 4)
        for _ in range(200):
            apart = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(apart & mask == 0 for mask in masks)
