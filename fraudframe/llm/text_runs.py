"""Periodic runs of words: lists, lines and phrases that a text repeats without a break.

A run is a stretch of words that equals itself shifted by its period and can be extended
on neither side. Every run holds a Lyndon word of the period's length that is the longest
one at its start under some order of the words or under the reverse of that order. The
first phase of Baier's suffix sorter refines groups of suffixes until each group shares its
longest Lyndon prefix, so it yields those lengths for all positions without sorting the
suffixes. They are taken under both orders, and each such word is extended to both sides as
far as the text keeps its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudframe.llm.wordarrays import mixed, pieces, text_buffer

SHORTEST = 12

_SPACES = np.arange(256, dtype=np.uint8)
_SPACES[9:14] = 32

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Suffixes start in groups by their first symbol. Groups are taken from the highest to the
    lowest. A member of the group hands its group's word to the nearest suffix before it that
    lies in a lower group. Suffixes of one group that are handed equally many words form a new
    group just above their old one, as their Lyndon prefix grows by those words.
    """
    members: list[list[int]] = []
    group = [0] * len(symbols)
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        by_symbol.setdefault(symbol, []).append(i)
    for number, symbol in enumerate(sorted(by_symbol)):
        members.append(by_symbol[symbol])
        for i in by_symbol[symbol]:
            group[i] = number
    lower = list(range(-1, len(members) - 1))
    upper = list(range(1, len(members) + 1))
    length = [1] * len(members)
    # before[i + 1] leads to i itself while its group is still to come, and further left after.
    before = list(range(len(symbols) + 1))
    result = [0] * len(symbols)
    current = len(members) - 1
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        size = length[current]
        for i in taken:
            result[i] = size
            before[i + 1] = i
        handed: dict[int, int] = {}
        for i in taken:
            at = i
            while before[at] != at:
                before[at] = at = before[before[at]]
            if at:
                handed[at - 1] = handed.get(at - 1, 0) + 1
        new: dict[tuple[int, int], int] = {}
        for i, times in sorted(handed.items(), key=lambda x: -x[1]) if len(handed) > 1 else handed.items():
            old = group[i]
            number = new.get((old, times))
            if number is None:
                number = new[old, times] = len(members)
                members.append([])
                length.append(length[old] + times * size)
                above = upper[old]
                lower.append(old)
                upper.append(above)
                upper[old] = number
                lower[above] = number
            members[number].append(i)
            group[i] = number
        current = lower[current]
    return result


def _equal_words(blocks: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words are the same from two positions on (step 1) or before them (step -1)."""
    left, right, total = left.copy(), right.copy(), np.zeros(len(left), np.int64)
    for k in range(len(blocks) - 1, -1, -1):
        size, block = 1 << k, blocks[k]
        a, b = (left, right) if step > 0 else (left - size, right - size)
        fits = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(block))
        same = fits & (block[np.where(fits, a, 0)] == block[np.where(fits, b, 0)])
        left, right, total = left + step * size * same, right + step * size * same, total + size * same
    return total


def runs_of(codes: np.ndarray, borders: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """(start, length, period) of all runs in the word sequences between ``borders``.

    ``codes`` numbers the words, with the same number for the same word. A run has at least
    ``shortest`` words and two periods. Blocks of words are compared by 64-bit hashes.
    """
    gram = (shortest + 1) // 2
    if len(codes) < shortest:
        return np.zeros((0, 3), np.int64)
    # In a run, every word lies in a group of `gram` words that its text has twice. Stretches
    # of such words are far shorter than the texts, and no run leaves its stretch.
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    value = mixed(text.astype(np.uint64) + np.uint64(1))
    value = value[:len(codes) - gram + 1]
    for k in range(gram):
        value = mixed(value + codes[k:len(codes) - gram + 1 + k].astype(np.uint64))
    value = np.where(text[:len(value)] == text[gram - 1:], value, np.arange(len(value), dtype=np.uint64))
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    twice = np.zeros(len(value), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(codes) + 1, np.int64)
    change[:len(value)] += twice
    change[gram:gram + len(value)] -= twice
    covered = np.cumsum(change)[:-1] > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1] | (text[1:] != text[:-1])
    starts = np.flatnonzero(begins)
    ends = starts + np.add.reduceat(covered, starts) if len(starts) else starts
    long = ends - starts >= shortest
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return np.zeros((0, 3), np.int64)

    # The stretches on end, each followed by a word that stands nowhere else.
    joined, origin, at, root = [], [], [], []
    offset = 0
    for number, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        part = codes[start:end]
        joined += [part, [-1 - number]]
        origin.append(start - offset)
        symbols = part.tolist()
        for ordered in (symbols, [-s for s in symbols]):
            root.append(np.array(lyndon_lengths(ordered)))
            at.append(np.arange(offset, offset + len(part)))
        offset += len(part) + 1
    words, at, root = np.concatenate(joined).astype(np.int64), np.concatenate(at), np.concatenate(root)
    likely = (words[at] == words[at + root]) | (at > 0) & (words[at - 1] == words[at + root - 1])
    at, root = at[likely], root[likely]
    blocks = [mixed(words.astype(np.uint64))]
    while 1 << len(blocks) <= int((ends - starts).max()):
        half = 1 << (len(blocks) - 1)
        blocks.append(mixed(blocks[-1][:-half] * np.uint64(3) + blocks[-1][half:]))
    before = _equal_words(blocks, at, at + root, -1)
    after = _equal_words(blocks, at, at + root, 1)
    length = before + root + after
    run = length >= np.maximum(shortest, 2 * root)
    start = (at - before)[run]
    stretch = np.searchsorted(np.cumsum(ends - starts + 1), start, "right")
    found = np.stack([start + np.array(origin)[stretch], length[run], root[run]], axis=1)
    return np.unique(found, axis=0)[:, [0, 1, 2]]


def _collapse(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the words that only repeat a run's first period."""
    data, offsets = text_buffer(texts)
    data = _SPACES[data]
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    borders = np.searchsorted(at, offsets)
    compact = data[inside]
    word_ends = np.append(np.flatnonzero(first[inside]), len(compact)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(word_ends), pa.py_buffer(compact)])
    codes = words.dictionary_encode().indices.to_numpy() if len(at) else np.zeros(0, np.int32)
    runs = runs_of(codes, borders, shortest)

    change = np.zeros(len(at) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    # Kept words and the white space just before each, except before a text's first kept word.
    bytes_kept = inside.copy()
    bytes_kept[inside] = np.repeat(kept, np.diff(word_ends))
    earlier = np.cumsum(kept) - kept
    spaced = kept & (earlier > np.repeat(earlier[borders[:-1][np.diff(borders) > 0]], np.diff(borders)[np.diff(borders) > 0]))
    bytes_kept[at[spaced] - 1] = True
    ends = np.append(0, np.cumsum(bytes_kept))[offsets]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts),
                                      [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[bytes_kept])])
    of_text = np.searchsorted(borders, runs[:, 0], "right") - 1
    columns = [pa.array(runs[:, 0] - borders[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)),
                                     pa.StructArray.from_arrays(columns, fields=list(RUN)))
    return lists, collapsed.cast(pa.string())


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shortest: int = SHORTEST) -> DataFrame:
    """The runs of every text and the text with one period left of each.

    Returns the id, ``runs`` (start as a word number from 0, length and period in words, by
    start and then period) and ``collapsed`` (the kept words joined by one space). A word is
    left out if some run contains it after that run's first period. Null and empty texts have
    no runs and an empty ``collapsed``. Rows that repeat an id are treated each on its own.
    Other columns are ignored. A text is read whole, in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            runs, collapsed = _collapse(piece.column("text"), shortest)
            yield pa.RecordBatch.from_arrays([piece.column("id"), runs, collapsed], ["id", "runs", "collapsed"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, RESULT).withColumnRenamed("id", id_column)


def run_digest(collapsed: DataFrame) -> DataFrame:
    """One row per text of ``collapse_runs``: number of runs, the longest run, and checksums.

    The longest run is the one with most words, then the smallest start, then the smallest
    period; its columns are null for a text without runs. ``exponent_milli`` says how often the
    period fits into the run, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
