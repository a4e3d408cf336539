"""Vector links against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from fraudframe.llm import vector_graph
from fraudframe.llm.vector_graph import embedding_links, link_vectors


def expected(rows):
    good = [(i, label, np.array(v, float)) for i, v, label in rows
            if v is not None and label is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)]
    root = {i: i for i, *_ in rows}
    links = dict.fromkeys(root, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    good.sort(key=lambda r: r[0])
    for k, (i, label, x) in enumerate(good):
        for j, other, y in good[k + 1:]:
            if label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (links[i], find(i)) for i in root}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


def made_up(rng, groups, alone):
    rows = []
    for size in groups:
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * 0.13, 1) for _ in range(size)]
    rows += [(rng.normal(size=16), int(rng.integers(0, 2))) for _ in range(alone)]
    order = rng.permutation(len(rows))
    return [(int(i), [float(v) for v in rows[k][0]], rows[k][1]) for i, k in enumerate(order)]


def test_equals_all_pairs(spark, monkeypatch):
    # Small graphs, so that shards overlap and are divided as on large tables.
    monkeypatch.setattr(vector_graph, "GRAPH_ROWS", 60)
    rows = made_up(np.random.default_rng(3), [150, 20, 5, 2, 2], 250)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    want, got = expected(rows), result(link_vectors(df))
    assert set(got) == set(want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i][1] != want[i][1] for i in want) <= 2


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [-1.0, 0.0], 1),
            (12, [1e200, 1e199], 1), (13, [1.0], 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    got = result(link_vectors(df))
    assert {i for i, (n, _) in got.items() if n} == {1, 2, 12} and got[12] == (2, 1) and len(got) == 13


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_embeddings_table(spark, small_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    assert result(embedding_links(spark, small_dir)) == expected(rows)
