"""Words and word shingles of whole Arrow text columns, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Letters A-Z count as a-z; nothing else is folded.
All functions work on a column of texts at once: the bytes of all texts lie in one
buffer, so word borders and shingle hashes are a few array operations however the
texts are cut into rows. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5

# Most bytes of text turned into arrays at once (one longer text is still one piece).
PIECE_BYTES = 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[9:14] = 32

# Only letters, digits and characters outside ASCII; every other byte separates words.
LETTERS = _FOLD.copy()
LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = 32

# Odd 64-bit multipliers that give every position in a shingle its own weight.
_WEIGHTS = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts on end, and the offset at which each text starts (and the last ends)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        _, offsets = text_buffer(texts)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def words(texts: pa.Array, fold: np.ndarray = _FOLD) -> tuple[pa.Array, np.ndarray]:
    """All words as one Arrow array, and the index of each text's first word (and the total).

    ``fold`` maps every byte to the one that counts in its place; a space separates words.
    """
    data, offsets = text_buffer(texts)
    data = fold[data]
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    compact = data[inside]
    borders = np.append(np.flatnonzero(first[inside]), len(compact)).astype(np.int64)
    array = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(borders), pa.py_buffer(compact)])
    return array, np.searchsorted(at, offsets)


def word_hashes(array: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    coded = array.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    distinct = np.fromiter((digest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy()] if len(array) else np.zeros(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, its whole word sequence;
    a text without words has none.
    """
    array, begins = words(texts)
    hashes = word_hashes(array)
    counts = np.diff(begins)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n - begins[:-1], n)
    value = np.zeros(len(text), np.uint64)
    length = np.minimum(counts, size)[text]
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for k in range(size):
        value += np.where(k < length, padded[start + k], np.uint64(0)) * _WEIGHTS[k]
    value = mixed(value + length.astype(np.uint64))
    ends = np.cumsum(n)
    for start, end in zip(ends - n, ends):
        value[start:end].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(counts) + 1))
