"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from fraudframe.llm.near_duplicates import document_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None) -> frozenset:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(folded)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            a, b = sets[i], sets[j]
            both = len(a & b)
            if both and 100 * both >= 75 * (len(a) + len(b) - both):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def result(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_equals_all_pairs_on_edited_copies(spark):
    # Texts, copies and edits are made up for the test.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows: list[tuple[int, str | None]] = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((7, 30, 90, 200)))]
        for _ in range(rng.choice((1, 3, 25))):
            copy = list(base)
            for _ in range(rng.randrange(0, 7)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    rng.shuffle(rows)
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_odd_texts(spark):
    rows = [(5, None), (6, ""), (7, " \t\n"), (8, "One two"), (9, "one\x0btwo "), (10, "two one"), (11, "ÀB c d e f"),
            (12, "àb c d e f"), (13, "a b c d e"), (14, "A B C D E"), (15, "x " * 50_000), (16, "X x x x x x")]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, id string, n int")
    assert result(near_duplicates(df)) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (2, True), (3, False), (3, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_table_equals_all_pairs(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert result(document_near_duplicates(spark, small_dir)) == expected(rows)
