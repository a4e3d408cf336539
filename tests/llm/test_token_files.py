"""Token files: an exact round trip, access to single documents, and damage."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from fraudframe.llm import token_files
from fraudframe.llm.token_files import TOKENIZER_FILE, TokenFile, WordEncoder, document_token_files, token_file_digest, write_file


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(tokenizer_path()), 0, []
    for document, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((document, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_odd_texts(spark):
    texts = [None, "", " ", "a", "  two  spaces ", "line\nnext\n\nline \n x", "tab\there", "é à ç, ñ", "日本 語 한국", "x y   z \u0085 w",
             "<|endoftext|> in <|endoftext|>text", "don't we'll I'm 'tis", "w " * 90_000, "same", "same"]
    rows = [(7 * k % 31, t) for k, t in enumerate(texts)] + [(-5, "below"), (None, "no id"), (3, "again"), (3, "again")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    assert sorted(map(tuple, token_file_digest(df, tokenizer_path()).collect()), key=lambda r: r[1]) == expected(rows)


def test_words_equal_whole_texts(monkeypatch):
    """Words of all kinds of characters, with few of them remembered."""
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 3000)
    rng, tokenizer = random.Random(8), Tokenizer.from_file(tokenizer_path())
    parts = [*"aeinrstLT'.,-_~<>|/(\"0123", " ", " ", " ", "\n", "é", "Ü", "ß", "ÿ", "×", "÷", "µ", "ª", "²", "\u00a0", "\u00ad", "日", "ğ",
             "'s", "'re", "'ll", "'T", "<|endoftext|>", "the", "ing"]
    encode = WordEncoder(tokenizer_path())
    for _ in range(60):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(50)]
        ids, begins = encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_table(spark):
    assert token_file_digest(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).collect() == []


def test_documents_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_token_files(spark, small_dir).collect()), key=lambda r: r[1]) == expected(rows)


def test_single_documents_and_damage():
    rng = np.random.default_rng(1)
    documents = [(k // 2, rng.integers(0, 50_000, n).astype(np.uint32)) for k, n in enumerate([5, 0, 70_000, 65_536, 1, 200_000, 3])]
    sink = io.BytesIO()
    assert write_file(sink, documents) == (7, sum(len(t) for _, t in documents))
    data = sink.getvalue()
    file = TokenFile(io.BytesIO(data), len(data))
    assert file.find(1) == [2, 3] and file.find(9) == []
    for k in (5, 0, 3, 2, 6, 1, 4):
        assert file.tokens(k).tolist() == documents[k][1].tolist()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(t.tobytes() for _, t in documents)
    broken = bytearray(data)
    broken[int(file.starts[1]) + 40] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(io.BytesIO(bytes(broken)), len(broken)).frame(1)
