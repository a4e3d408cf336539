"""Token alignment against a plain one, token by token, of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fraudframe.llm import token_alignment
from fraudframe.llm.token_alignment import TOKENIZER_FILES, alignment_report, closed, document_token_alignment, fragment, joined, pair_encoder


def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES)


@pytest.fixture(scope="module")
def libraries():
    a, b = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    return a, b


def plain_tokens(libraries, text):
    """Ids of both tokenizers; none if they don't spell a space and the text."""
    encoder = pair_encoder(*paths())
    if not text:
        return [], []
    a, b = libraries[0].encode(" " + text, add_special_tokens=False).ids, libraries[1].encode(text)
    whole = (" " + text).encode()
    same = b"".join(encoder.a_bytes[i] for i in a) == whole == b"".join(encoder.b_bytes[i] for i in b)
    return (a, b) if same else ([], [])


def expected(libraries, rows):
    encoder, found, count = pair_encoder(*paths()), [], Counter()
    for doc, text in rows:
        a, b = plain_tokens(libraries, text)
        a_ends, b_ends = (np.cumsum([len(table[i]) for i in ids]).tolist() if ids else []
                          for table, ids in ((encoder.a_bytes, a), (encoder.b_bytes, b)))
        links, groups, i, j, first = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            end_a, end_b = a_ends[i], b_ends[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append(",".join(map(str, a[first[0]:i])) + "|" + ",".join(map(str, b[first[1]:j])))
                first = i, j
        count.update(links)
        found.append((doc, a, b, groups, links))
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return sorted((doc if doc is not None else -1, len(a), len(b), len(groups), len(links), sum(count[x] == most[x[1]] for x in links),
                   sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                  for doc, a, b, groups, links in found)


def got(rows):
    return sorted((r.doc_id if r.doc_id is not None else -1, *tuple(r)[1:]) for r in rows)


TEXTS = [None, "", " ", "a", "  two  spaces ", "line\nnext\n\nline \n x", "\n", "tab\there", "é à ç, ñ", "日本 語 한국 🙂", "x y \u0085 w", "a▁b",
         "</s> <s> <0x41> <|endoftext|> <unk>", "don't we'll", "null \x00 byte", "same words", "same words", "trail \n", "x" * 700]


def test_odd_rows_and_long_texts(spark, libraries, monkeypatch):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", 50)
    rng = random.Random(6)
    parts = ["the ", "word ", "\n", "  ", "é", "日本", "ing", "token", "'s ", "12 ", "."]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    rows = [(k % 70, t) for k, t in enumerate(texts)] + [(None, "no id")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    assert got(alignment_report(df, paths()).collect()) == expected(libraries, rows)
    monkeypatch.setattr(token_alignment, "PAIRS", 100)
    assert got(alignment_report(df, paths()).collect()) == expected(libraries, rows)
    assert alignment_report(df.limit(0), paths()).collect() == []


def test_fragments_join_in_any_order(libraries):
    encode, rng = pair_encoder(*paths()), random.Random(7)
    for text in [t for t in TEXTS if t] + ["some words 日本 and\nlines that go on, é à ç " * 5]:
        data = (" " + text).encode()
        cuts = [0, *sorted(rng.randrange(len(data) + 1) for _ in range(6)), len(data)]
        parts = [fragment(encode, data[a:b]) for a, b in zip(cuts, cuts[1:])]
        left = joined(encode, [joined(encode, parts[:3]), joined(encode, parts[3:])])
        right = joined(encode, [parts[0], joined(encode, [joined(encode, parts[1:6]), parts[6]])])
        for whole in (left, right):
            assert [x.tolist() for x in closed(encode, whole)] == [list(x) for x in plain_tokens(libraries, text)]


def test_documents_table(spark, small_dir, libraries):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert got(document_token_alignment(spark, small_dir).collect()) == expected(libraries, rows)
