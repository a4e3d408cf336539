"""Source mixing against a plain computation of the same targets."""

from __future__ import annotations

import re
from collections import defaultdict

from fraudframe.llm.source_mixing import document_mix, mix_sources


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    out, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            return out | share
        for s in full:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def check(rows, result, slack: int) -> None:
    """``slack``: the largest document, as the last part of a repetition takes whole ones."""
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {}
    for i, text, s in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source[i] = s
    want = targets(sizes)
    for r in result:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * max(want[s], 1)
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= slack for s in sizes)


def test_caps_and_odd_sources(spark):
    rows = [(i, "w " * (i % 7), "big" if i % 3 else "a") for i in range(400)]
    rows += [(500, "one\x0btwo three", None), (501, None, "only null"), (502, "", ""), (503, "x y", "Z"), (504, "x", "é")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    result = mix_sources(df).collect()
    assert len(result) == len(rows)
    check(rows, result, 7)
    assert sorted(map(tuple, result)) == sorted(map(tuple, mix_sources(df.repartition(3)).collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_documents_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()]
    check(rows, document_mix(spark, small_dir).collect(), max(len((t or "").split()) for _, t, _ in rows))
