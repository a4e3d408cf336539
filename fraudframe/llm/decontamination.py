"""Benchmark passages inside documents, also reworded ones, by their rarest words and word order.

Documents are read in overlapping passages. A passage that repeats enough of a benchmark item
cannot lack all of the item's rarest words, so these find every passage worth comparing. The
longest common subsequence of words then tells how much of the item, and of its answer (its
last sentence), the passage repeats in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.wordarrays import LETTERS, pieces, words
from fraudframe.session import Scratch
from fraudframe.sources.ingest import table_path

# Words of a passage and from one passage to the next; items are compared in parts of STEP words at most.
PASSAGE_WORDS = 96
STEP = 48

# Benchmark items that one pass over the corpus looks for.
BLOCK_ITEMS = 2000

# Words of an item's key that a passage must have to be compared with the item.
KEY_WORDS = 3

ITEM_SHARE = 0.6
ANSWER_SHARE = 0.6


@dataclass
class Item:
    """A part of a benchmark item: its words, and how many of them at the end are the answer.

    The answer stands in the last part alone; one without words counts as that whole part.
    """

    item: int
    words: list[int]
    answer: int


def item_parts(rows: list[tuple[int, str | None]]) -> tuple[list[Item], pa.Array]:
    """The parts of all items, with words as places in the returned vocabulary."""
    texts = pa.array([text for _, text in rows], pa.string())
    answers = pa.array([([""] + [s for s in (text or "").replace("\n", ". ").split(". ") if s.strip()])[-1] for _, text in rows])
    array, begins = folded_words(texts)
    answer_words = np.diff(folded_words(answers)[1])
    coded = array.dictionary_encode()
    places, parts = coded.indices.to_numpy(), []
    for (item, _), answer, start, end in zip(rows, answer_words.tolist(), begins, begins[1:]):
        count = max(1, -(-(end - start) // STEP))
        borders = np.linspace(start, end, count + 1).astype(int)
        for k in range(count):
            own = places[borders[k]:borders[k + 1]].tolist()
            if own:
                parts.append(Item(item, own, min(answer or len(own), len(own)) if k == count - 1 else 0))
    return parts, coded.dictionary


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return words(pc.utf8_lower(texts), LETTERS)


def vocabulary_places(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary, -1 for other words, and where each text's words begin."""
    array, begins = folded_words(texts)
    return pc.index_in(array, value_set=vocabulary).fill_null(-1).to_numpy(), begins


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def part_keys(parts: list[Item], frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest words of every part, as (word, part) pairs by word, and how many a passage must have.

    A passage that repeats ITEM_SHARE of a part lacks the other words at most. So it has at least
    ``k`` of the part's rarest words if these are ``k`` more than it may lack, however frequent they are.
    """
    pairs, needed = [], []
    for k, part in enumerate(parts):
        repeated = int(np.ceil(ITEM_SHARE * len(part.words) - 1e-9))
        needed.append(min(KEY_WORDS, repeated))
        rarest = sorted(part.words, key=lambda w: (frequency[w], w))
        pairs += [(w, k) for w in rarest[:len(rarest) - repeated + needed[-1]]]
    of_word, having = np.array(sorted(pairs)).T
    return of_word, having, np.array(needed)


class Passages:
    """The passages of a column of texts, as (passage, term) pairs of the words marked in ``telling``."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array, telling: np.ndarray):
        self.words, begins = vocabulary_places(texts, vocabulary)
        counts = np.diff(begins)
        n = np.maximum(1, -(-(counts - PASSAGE_WORDS) // STEP) + 1)
        self.text = np.repeat(np.arange(len(counts)), n)
        order = np.arange(len(self.text)) - np.repeat(np.cumsum(n) - n, n)
        self.start = begins[:-1][self.text] + order * STEP
        self.end = np.minimum(self.start + PASSAGE_WORDS, begins[1:][self.text])
        places = np.flatnonzero(np.append(telling, False)[self.words])
        low, high = np.searchsorted(places, self.start), np.searchsorted(places, self.end)
        passage = np.repeat(np.arange(len(low)), high - low)
        k = np.arange(len(passage)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[passage]
        pairs = np.unique(passage * len(vocabulary) + self.words[places[k]])
        self.passage, self.term = pairs // len(vocabulary), pairs % len(vocabulary)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, item_id, item_share, answer_share) for every benchmark item that a document repeats.

    A document repeats an item if one of its passages has at least 0.6 of the item's words, and
    of its answer, in the same order. A long item is compared in parts, of which the one with
    the answer must be found: a question alone is no leak. Case and punctuation don't count. Null and empty texts and items match nothing; repeated rows count once, and
    rows without an id are left out. The benchmark is looked for in blocks, one pass over the
    documents for each. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = "id long, item long, item_share double, answer_share double"
    with Scratch(spark, "leaks") as scratch:
        items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).distinct()
        items = scratch.save(items.where("item is not null and text is not null"), "items")
        found, last, block = spark.createDataFrame([], schema), None, 0
        while rows := (items if last is None else items.where(last)).orderBy("item", "text").limit(BLOCK_ITEMS).collect():
            item, text = F.lit(rows[-1].item), F.lit(rows[-1].text)
            last = (F.col("item") > item) | (F.col("item") == item) & (F.col("text") > text)
            parts, vocabulary = item_parts([tuple(r) for r in rows])
            if parts:
                found = found.union(_find_block(texts, parts, vocabulary, schema, scratch, str(block)))
            block += 1
        return (found.groupBy("id", "item").agg(F.max("item_share").alias("item_share"), F.max("answer_share").alias("answer_share"))
                .where(F.col("answer_share") >= ANSWER_SHARE).select(F.col("id").alias(id_column), F.col("item").alias(item_column), "item_share", "answer_share").checkpoint())


def _find_block(texts: DataFrame, parts: list[Item], vocabulary: pa.Array, schema: str, scratch: Scratch, name: str) -> DataFrame:
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for piece in pieces(batches, "text"):
            counts += np.bincount(vocabulary_places(piece.column("text"), vocabulary)[0] + 1, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(counts)], ["term", "n"])

    frequency = np.zeros(len(vocabulary) + 1)
    for row in texts.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[row.term + 1] = row.n
    of_word, having, needed = part_keys(parts, frequency[1:])
    first = np.searchsorted(of_word, np.arange(len(vocabulary) + 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            p = Passages(piece.column("text"), vocabulary, np.diff(first) > 0)
            n = np.diff(first)[p.term]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[p.term], n)
            shared, count = np.unique(np.repeat(p.passage, n) * len(parts) + having[at], return_counts=True)
            ids, rows, last = piece.column("id"), [], -1
            for pair in shared[count >= needed[shared % len(parts)]].tolist():
                i, part = pair // len(parts), parts[pair % len(parts)]
                if i != last:
                    passage, last = p.words[p.start[i]:p.end[i]].tolist(), i
                    present = set(passage)
                # Words in any order are counted first, which is faster and never less.
                if sum(map(present.__contains__, part.words)) / len(part.words) < ITEM_SHARE:
                    continue
                share = common_subsequence(part.words, passage) / len(part.words)
                if share >= ITEM_SHARE:
                    answer = common_subsequence(part.words[-part.answer:], passage) / part.answer if part.answer else 0.0
                    if answer >= ANSWER_SHARE or not part.answer:
                        rows.append((ids[int(p.text[i])].as_py(), part.item, share, answer))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "item", "item_share", "answer_share"])

    return scratch.save(texts.mapInArrow(compare, schema), f"found{name}")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` that the whole ``documents`` table repeats."""
    return find_leaks(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark")))
