"""Token counts against the tokenizer itself, on texts made up to hit every rule."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudframe.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_tokens, document_token_counts, piece_starts

PARTS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'", "''", *"rvlest1-_. \na", "'S", "'RE", "٣", "½", "\u0085", "　", "É", "é",
         "é", "́", "ß", "İ", "Σ", "K", "日本", "한국", "한", "ſ", "ﬁ", "🙂", "​", "\x00", "﻿",
         "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"]


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def library_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(path())
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_equal_tokenizer():
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choice("aeinrst") for _ in range(rng.randrange(1, 60))) for _ in range(2000)]
    texts += ["a" * 5000, "'" * 999, "'r" * 777, "'l" * 301 + "'ll", "", " "]
    assert TokenCounter(path())(texts).tolist() == library_counts(texts)


def test_chunks_do_not_change_pieces(monkeypatch):
    kinds = np.append(np.random.default_rng(4).integers(0, 9, 5000), 0).astype(np.uint8)
    whole = piece_starts(kinds)
    for size in (1, 7, 4096):
        monkeypatch.setattr("fraudframe.llm.token_counts.CHUNK", size)
        assert (piece_starts(kinds) == whole).all()


def test_forgotten_states_and_pieces(monkeypatch):
    monkeypatch.setattr("fraudframe.llm.token_counts.MOST_STATES", 50)
    monkeypatch.setattr("fraudframe.llm.token_counts.MOST_PIECES", 5)
    texts = ["several different words that follow one another", "words that follow"] * 3
    assert TokenCounter(path())(texts).tolist() == library_counts(texts)


def test_other_tokenizers_are_refused():
    with pytest.raises((ValueError, KeyError)):
        TokenCounter(os.path.join(os.path.dirname(path()), "byte_bpe_50k.json"))


def test_odd_rows(spark):
    texts = [None, "", "é", "word " * 2048, "word " * 2049, "same", "same"]
    df = spark.createDataFrame([(k % 6, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    want = [(k % 6, len((t or "").encode()), n, n > 2048) for k, (t, n) in enumerate(zip(texts, library_counts(texts)))]
    assert sorted(map(tuple, count_tokens(df, path()).collect())) == sorted(want)
    assert count_tokens(df.limit(0), path()).collect() == []


def test_documents_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, small_dir).collect()}
    assert got == dict(zip([r.doc_id for r in rows], library_counts([r.text for r in rows])))
