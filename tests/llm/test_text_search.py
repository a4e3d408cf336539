"""Licence notices and benchmark passages against plain search, and reworded ones."""

from __future__ import annotations

import random
import re

from fraudframe.llm.decontamination import common_subsequence, document_leaks, find_leaks
from fraudframe.llm.licenses import FULL_TEXTS, NOTICES, document_licenses, find_licenses


def plain(text: str | None) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "


def tables(spark, folder, *names):
    return [[tuple(r) for r in spark.read.parquet(f"{folder}/{n}.parquet").select(*c).collect()] for n, *c in names]


def test_notices_of_the_documents_table(spark, small_dir):
    (documents,) = tables(spark, small_dir, ("documents", "doc_id", "text"))
    want = {(i, name) for i, text in documents for name, notice in NOTICES.items() if plain(notice) in plain(text)}
    assert {(r.doc_id, r.license) for r in document_licenses(spark, small_dir).collect()} == want


def test_changed_notices_and_odd_rows(spark):
    gpl = NOTICES["GPL-3.0"]
    rows = [(1, gpl.upper()), (2, "x " * 30_000 + gpl.replace("version 3", "version 2")), (3, "This work is licensed."), (4, None), (5, ""),
            (6, "license"), (7, f"{NOTICES['MIT']} and\n{gpl}"), (7, f"{NOTICES['MIT']} and\n{gpl}"), (None, gpl)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, license string")
    got = sorted((r.doc_id or 0, r.license, r.first_word) for r in find_licenses(df).collect())
    assert [g[:2] for g in got] == [(0, "GPL-3.0"), (1, "GPL-3.0"), (2, "GPL-3.0"), (7, "GPL-3.0"), (7, "MIT")]
    assert find_licenses(df.limit(0)).collect() == []


def test_full_texts_and_short_notices(spark):
    rows = [(k, f"{'x ' * 300}Copyright A. Author\n{text}{' y' * 300}") for k, text in enumerate(FULL_TEXTS.values())]
    rows.append((9, "Some words before. ALL RIGHTS\nreserved, and more after them."))
    got = {(r.doc_id, r.license): r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {*enumerate(FULL_TEXTS), (9, "All-Rights-Reserved")}
    assert got[9, "All-Rights-Reserved"].first_word == 3


def test_leaks_of_the_documents_table(spark, small_dir):
    documents, items = tables(spark, small_dir, ("documents", "doc_id", "text"), ("benchmark", "item_id", "text"))
    want = {(i, k) for i, text in documents for k, item in items if plain(item) in plain(text)}
    assert {(r.doc_id, r.item_id) for r in document_leaks(spark, small_dir).collect()} == want


def test_reworded_items_and_odd_rows(spark):
    # Items and texts are made up for the test.
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ara", "elo", "imu", "ota", "uri", "enka", "osti")]
    items = [(k, " ".join(rng.sample(words, 30)) + ". " + " ".join(rng.sample(words, 6))) for k in range(6)]
    reworded = items[2][1].split()
    for k in range(0, len(reworded), 6):
        reworded[k] = "other"
    filler = [" ".join(f"w{rng.randrange(5000)}" for _ in range(300)) for _ in range(30)]
    rows = [(k, t) for k, t in enumerate(filler)] + [
        (100, f"{filler[0]} {items[0][1].upper()} {filler[1]}"), (101, f"{filler[2]} {' '.join(reworded)}"), (102, items[1][1][:40]),
        (103, " ".join(sorted(items[3][1].split()))), (104, None), (105, ""), (None, items[4][1]), (100, items[0][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item long")
    benchmark = spark.createDataFrame([*items, items[0], (8, None), (9, ""), (None, "x")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(df, benchmark).collect()) == [(100, 0), (101, 2)]
    assert find_leaks(df, benchmark.limit(0)).collect() == [] == find_leaks(df.limit(0), benchmark).collect()


def test_items_in_many_documents(spark):
    # Items and texts are made up for the test: one item stands in half of all documents.
    rng = random.Random(3)
    item = " ".join(f"q{k}" for k in range(20))
    rows = [(k, " ".join(f"w{rng.randrange(3000)}" for _ in range(150)) + (f" {item}" if k % 2 else "")) for k in range(60)]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == list(range(1, 60, 2))


def test_items_without_their_rarest_words(spark):
    # Items and texts are made up for the test: each item has 9 frequent words and 6 that only it has, all of them replaced.
    rng = random.Random(4)
    common = [f"c{k}" for k in range(300)]
    items, rows = [], [(k, " ".join(rng.choices(common, k=200))) for k in range(100)]
    for k in range(40):
        frequent = rng.sample(common, 9)
        order = rng.sample([*frequent, *[f"r{k}x{n}" for n in range(6)]], 15)
        items.append((k, " ".join(order)))
        rows.append((1000 + k, " ".join([f"z{n}" for n in range(40)] + [w if w in frequent else "other" for w in order])))
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(1000 + k, k) for k in range(40)} <= {(r.doc_id, r.item_id) for r in got.collect()}


def test_texts_of_one_item_in_two_blocks(spark, monkeypatch):
    monkeypatch.setattr("fraudframe.llm.decontamination.BLOCK_ITEMS", 2)
    texts = [" ".join(f"{letter}{k}" for k in range(12)) for letter in "abc"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, t) for t in texts], "item_id long, text string")
    assert sorted(r.doc_id for r in find_leaks(df, benchmark).collect()) == [0, 1, 2]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *(row[j] for j in range(1, len(row)))] if not b else _next(row, x, b)
        assert common_subsequence(a, b) == row[-1]


def _next(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


def test_question_of_a_long_item_is_no_leak(spark):
    # Made up: a question of 100 words and an answer of 8.
    question, answer = " ".join(f"q{i}" for i in range(100)), " ".join(f"a{i}" for i in range(8))
    item = [(1, f"{question}. {answer}"), (2, f"{question} b. !!")]
    rows = [(0, f"x {question} y"), (1, f"x {question}. {answer} y"), (2, None)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(item, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 2), (1, 1), (1, 2)]
