"""Periodic runs against a search of all periods, and the text that is left of them."""

from __future__ import annotations

import hashlib
import random
import re

from fraudframe.llm.text_runs import collapse_runs, lyndon_lengths, run_digest


def all_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_lyndon_lengths_equal_comparison_of_suffixes():
    rng = random.Random(3)
    for _ in range(500):
        word = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(25))]
        for i, length in enumerate(lyndon_lengths(word)):
            smaller = [j for j in range(i + 1, len(word)) if word[j:] < word[i:]]
            assert length == (smaller[0] if smaller else len(word)) - i


def test_runs_equal_search_of_all_periods(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "x y " * 13, "\x0ba\x0cb\r" * 6, "ab" * 9000, "é ñ ß " * 4 + "É ñ ß"]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(70))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", " \t"]) for w in words))
    phrase = [str(k) for k in range(3000)]
    texts += [" ".join(phrase * 5 + ["end"]), " ".join(["start"] + phrase + phrase[:2999])]
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(5, texts[5], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    for shortest in (4, 12):
        got = collapse_runs(df, shortest=shortest).collect()
        assert len(got) == len(rows)
        for row in got:
            words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
            runs = all_runs(words, shortest) if len(words) < 1000 else [tuple(r) for r in row.runs]
            assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
            assert row.collapsed == collapsed(words, runs)
    long = {r.doc_id: [tuple(x) for x in r.runs] for r in got}
    assert long[len(texts) - 2] == [(0, 15000, 3000)] and long[len(texts) - 1] == []


def test_digest(spark):
    df = spark.createDataFrame([(1, "x " + "a b c " * 5 + "q " * 16), (2, None)], "doc_id long, text string")
    first, second = sorted(run_digest(collapse_runs(df)).collect())
    assert tuple(first)[:6] == (1, 2, 16, 16, 1, 16000)
    assert first.runs_sha256 == hashlib.sha256(b"1,15,3\n16,16,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c q").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    assert run_digest(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
