"""Near-duplicate vectors and top products against full comparison, on vectors made here."""

import numpy as np

from meteoflow.llm.near_vectors import vector_groups
from meteoflow.llm.top_products import top_products


def made(n=120, width=8):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(n, width))
    near = base[: n // 2] + rng.normal(size=(n // 2, width)) * np.linspace(0, 0.25, n // 2)[:, None]
    vectors = [*base.tolist(), *near.tolist(), *base[:4].tolist()]
    labels = [int(k % n % 3) for k in range(len(vectors))]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [1.0, 2.0]]
    rows = [(k, v, g) for k, (v, g) in enumerate(zip(vectors, labels))] + [(900 + k, v, 0) for k, v in enumerate(odd)]
    return [*rows, (990, vectors[0], None), (991, vectors[1], None)]


def usable(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def test_links_and_groups(spark):
    rows = made()
    linked = {i: set() for i, _, _ in rows}
    for i, v, g in rows:
        for j, w, h in rows:
            if i < j and g is not None and g == h and usable(v) and usable(w) and len(v) == len(w) and any(v) and any(w):
                if np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= 0.98:
                    linked[i].add(j)
                    linked[j].add(i)
    group = {i: i for i in linked}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in linked[i])]) for i in linked}
    assert sum(map(len, linked.values())) > 60
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (1024, 16):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(df, block=block).collect()}
        assert got == {i: (len(linked[i]), group[i], group[i] == i) for i in linked}


def test_top_products(spark):
    rows = [(i, v) for i, v, _ in made()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if usable(v)}
    got = {}
    for r in top_products(df.where("vec_id % 20 = 0"), df, k=5, tree_rows=50, query_rows=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for q, best in got.items():
        wanted = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        assert best == [(-s, i) for s, i in wanted]
    assert set(got) == {i for i in whole if i % 20 == 0}
