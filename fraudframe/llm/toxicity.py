"""Toxicity by comparing two class-conditional Kneser-Ney models.

A word counts in a class once for each different word before it, as in Kneser-Ney
smoothing, so a text that was copied a thousand times weighs no more than one. A class
keeps its own counts, less a discount, for pairs of words and for words whose split between
the classes is beyond chance and wide. A rare pair backs off to its second word, a rare word
to its first letters, which it shares with its other forms, and these to a probability that
both classes share and that cancels out.
A document is as toxic as its worst window of words, by the difference of the two
log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.wordarrays import LETTERS, mixed, pieces, word_hashes, words
from fraudframe.session import Scratch
from fraudframe.sources.ingest import table_path

WINDOW_WORDS = 12
DISCOUNT = 0.75

# Twice the log-likelihood ratio at which a word's split between the classes is no chance (5 in 100 million).
EVIDENCE = 30.0

# Words with probabilities of their own are sent to every executor, 16 bytes for each. If there are
# more than these, they are sent in blocks of this size, one after the other.
MODEL_WORDS = 4_000_000

TOXIC_SCORE = 0.7

# Up to this many labels (16 bytes each) go to every executor, so that texts need no shuffle.
SENT_LABELS = 2_000_000

# Bytes of a word's beginnings, and how many times likelier in one class a word or a beginning must be.
STEMS = (5,)
WORD_RATIO = 3.0
STEM_RATIO = 20.0

# The lowest two bits of a hash tell what it stands for.
KIND = np.uint64(3)
WORD, STEM, PAIR = 0, 1, 2


def _of_kind(hashes: np.ndarray, kind: int) -> np.ndarray:
    return hashes & ~KIND | np.uint64(kind)


def expressions(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of all words, of their beginnings, of pairs with the word before, and each text's first word.

    Words that are no longer than a beginning, and first words for pairs, have 0 instead.
    """
    array, begins = words(pc.utf8_lower(texts), LETTERS)
    hashes = _of_kind(word_hashes(array), WORD)
    if not len(hashes):
        return hashes, [hashes for _ in STEMS], hashes, begins
    borders = np.frombuffer(array.buffers()[1], np.int64)
    data = np.append(np.frombuffer(array.buffers()[2], np.uint8), np.zeros(max(STEMS), np.uint8)).astype(np.uint64)
    found, stem = [], np.zeros(len(hashes), np.uint64)
    for k in range(max(STEMS)):
        stem = stem << np.uint64(8) | data[borders[:-1] + k]
        if k + 1 in STEMS:
            found.append(np.where(np.diff(borders) > k, _of_kind(mixed(stem), STEM), np.uint64(0)))
    pairs = _of_kind(mixed(mixed(_before(hashes, begins)) + hashes), PAIR)
    pairs[begins[:-1][begins[:-1] < begins[1:]]] = 0
    return hashes, found, pairs, begins


def _before(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The hash before each one in its text, 0 for the first."""
    before = np.append(np.uint64(0), hashes[:-1]) if len(hashes) else hashes.copy()
    before[begins[:-1][begins[:-1] < begins[1:]]] = 0
    return before


def worst_windows(value: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per text the largest mean over ``WINDOW_WORDS`` successive words."""
    running = np.append(0.0, np.cumsum(value))
    counts = np.diff(begins)
    n = np.maximum(counts - WINDOW_WORDS + 1, 1)
    text = np.repeat(np.arange(len(counts)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n - begins[:-1], n)
    end = np.minimum(start + WINDOW_WORDS, begins[1:][text])
    return np.maximum.reduceat((running[end] - running[start]) / WINDOW_WORDS, np.cumsum(n) - n)


@dataclass
class ToxicityModel:
    """Log-likelihood differences of expressions, by ascending hash, and the scores that belong to differences.

    Where the expressions are too many to be sent at once, ``table`` holds them as (word, weight) rows instead.
    """

    hashes: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    shares: np.ndarray
    table: DataFrame | None = None

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Per text the largest mean difference over ``WINDOW_WORDS`` successive words."""
        hashes, stems, pairs, begins = expressions(texts)
        value = np.zeros(len(hashes))
        if len(self.hashes):
            for known in (*stems, hashes, pairs):
                at = np.minimum(np.searchsorted(self.hashes, known), len(self.hashes) - 1)
                value = np.where(self.hashes[at] == known, self.weights[at], value)
        return worst_windows(value, begins)


def _blocks(table: DataFrame) -> Iterator[pd.DataFrame]:
    """All rows by ascending ``word``, at most ``MODEL_WORDS`` at a time."""
    last = None
    while len(block := (table if last is None else table.where(F.col("word") > last)).orderBy("word").limit(MODEL_WORDS).toPandas()):
        yield block
        last = block["word"].max().item()


def _by_hash(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows["weight"].to_numpy(float)[order]


def _places(hashes: np.ndarray, weights: np.ndarray):
    """Where each text holds the expressions with these ascending ``hashes``, and their weights.

    A place is four times the number of the word, plus 0 for a beginning, and more for what goes before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            whole, stems, pairs, begins = expressions(piece.column("text"))
            kinds = np.stack([*stems, whole, pairs], axis=1)
            at = np.minimum(np.searchsorted(hashes, kinds), len(hashes) - 1)
            word, kind = np.nonzero(hashes[at] == kinds)
            borders = pa.array(np.searchsorted(word, begins).astype(np.int32))
            place = (word - begins[np.searchsorted(begins, word, "right") - 1]) * 4 + kind
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), pa.array(np.diff(begins)), pa.ListArray.from_arrays(borders, pa.array(place)),
                 pa.ListArray.from_arrays(borders, pa.array(weights[at[word, kind]]))], ["key", "words", "places", "weights"])

    return run


def _measured(texts: DataFrame, model: ToxicityModel, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``texts`` with ``value`` in place of ``text``: what ``finish`` makes of their differences."""
    kept = [c for c in texts.columns if c != "text"]
    if model.table is None:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                value = finish(model.differences(piece.column("text")))
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in kept], pa.array(value)], [*kept, "value"])

        return texts.mapInArrow(measure, texts.select(*kept, F.lit(0.0).alias("value")).schema)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words, places, weights in zip(*[batch.column(c) for c in ("words", "places", "weights")]):
                place, value = places.values.to_numpy(), np.zeros(words.as_py())
                order = np.argsort(place)  # of several weights for a word the last one stays
                value[place[order] // 4] = weights.values.to_numpy()[order]
                found.append(worst_windows(value, np.array([0, len(value)]))[0])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(finish(np.array(found, float)))], ["key", "value"])

    key = F.sha2(F.coalesce("text", F.lit("")), 256).alias("key")
    with Scratch(texts.sparkSession, "toxicity-places") as scratch:
        found = [scratch.save(texts.select(key, "text").mapInArrow(
            _places(*_by_hash(block)), "key string, words long, places array<long>, weights array<double>").dropDuplicates(["key"]), f"block{i}")
            for i, block in enumerate(_blocks(model.table))]
        whole = reduce(DataFrame.unionByName, found).groupBy("key").agg(
            F.max("words").alias("words"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("places", "weights")])
        values = whole.mapInArrow(combine, "key string, value double")
        return texts.select(*kept, key).join(values, "key").drop("key").checkpoint()


def _distinct_contexts(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """(word, context) rows, each once, from arrays of hashes and of the contexts they have; 0 is no hash."""
    hashes, context = np.concatenate([h[h > 0] for h, _ in found]), np.concatenate([c[h > 0] for h, c in found])
    order = np.lexsort((context, hashes))
    hashes, context = hashes[order], context[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (context[1:] != context[:-1])
    return pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(context[new].astype(np.uint32).view(np.int32))],
                                      ["word", "context"])


def _context(before: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    return (before >> np.uint64(33)) << np.uint64(1) | toxic


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of words and beginnings, and in toxic texts those of pairs."""
    for piece in pieces(batches, "text"):
        hashes, stems, pairs, begins = expressions(piece.column("text"))
        toxic = np.repeat(piece.column("toxic").to_numpy(zero_copy_only=False).astype(np.uint64), np.diff(begins))
        context = _context(_before(hashes, begins), toxic)
        of_pair = _context(_before(_before(hashes, begins), begins), toxic)
        yield _distinct_contexts([*[(h, context) for h in (hashes, *stems)], (pairs * toxic, of_pair)])


def _pair_contexts(chosen: np.ndarray):
    """Contexts of the ``chosen`` pairs, ascending hashes, in ordinary texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, _, pairs, begins = expressions(piece.column("text"))
            known = chosen[np.minimum(np.searchsorted(chosen, pairs), len(chosen) - 1)] == pairs
            of_pair = _context(_before(_before(hashes, begins), begins), np.uint64(0))
            yield _distinct_contexts([(np.where(known, pairs, np.uint64(0)), of_pair)])

    return run


def rising_shares(bins: list[tuple[float, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Share of label 1 as a function of a value that never falls, from (value, label, count) rows.

    Neighbouring values are pooled as long as their shares fall. Returns the mean value and
    the share of every pool; half a case of each label is added to keep shares off 0 and 1.
    """
    pools: list[list[float]] = []  # sum of values, cases of label 1, cases
    for value, label, count in sorted(bins):
        pools.append([value * count, label * count, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    values, ones, counts = np.array(pools, float).T
    return values / counts, np.maximum.accumulate((ones + 0.5) / (counts + 1))


def train_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """Count both classes over all labelled documents; labels other than 0 and 1 are ignored.

    With labels of one class alone, or none, every text gets the same score.
    """
    spark = documents.sparkSession
    with Scratch(spark, "toxicity") as scratch:
        marks = scratch.save(labels.where(F.col(label_column).isin(0, 1)).select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")), "labels")
        sent = F.broadcast(marks) if marks.count() <= SENT_LABELS else marks
        texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(sent, "id")
                 .select("toxic", "text"))
        toxic = F.col("context").bitwiseAND(1)
        counts = (texts.mapInArrow(_contexts, "word long, context int").distinct().groupBy("word")
                  .agg(F.sum(toxic).alias("t"), F.sum(1 - toxic).alias("o")))
        counts = scratch.save(counts, "counts")
        kind = F.col("word").bitwiseAND(3)
        total = counts.where(kind != PAIR).agg(F.sum("t").alias("t"), F.sum("o").alias("o"),
                                                F.count_if(F.col("t") > 0).alias("t_words"),
                                                F.count_if(F.col("o") > 0).alias("o_words")).first()
        if not total.t or not total.o:
            prior = 0.5 if not (total.t or total.o) else 1.0 if total.t else 0.0
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(1), np.array([prior]))
        share = total.t / (total.t + total.o)
        # Only pairs that would be evidence if ordinary texts lacked them are looked for in ordinary texts, in blocks.
        pairs = scratch.save(counts.where(kind == PAIR).where(F.col("t") * (-2 * np.log(share)) >= EVIDENCE), "pairs")
        counts = counts.where(kind != PAIR)
        for block, chosen in enumerate(_blocks(pairs)):
            hashes = np.sort(chosen["word"].to_numpy(np.int64).view(np.uint64))
            ordinary = (texts.where("toxic = 0").mapInArrow(_pair_contexts(hashes), "word long, context int").distinct()
                        .groupBy("word").agg(F.count("*").alias("n")))
            both = pairs.where(F.col("word").between(chosen["word"].min().item(), chosen["word"].max().item())).join(ordinary, "word", "left")
            counts = counts.unionByName(scratch.save(both.select("word", "t", F.coalesce("n", F.lit(0)).alias("o")), f"pairs{block}"))
        both = F.col("t") + F.col("o")
        evidence = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (both * s))).otherwise(0.0)
                           for c, s in (("t", share), ("o", 1 - share)))
        backoff = both / (total.t + total.o)
        likely = {c: (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * total[f"{c}_words"] * backoff) / total[c] for c in "to"}
        wide = F.when(kind == STEM, float(np.log(STEM_RATIO))).otherwise(float(np.log(WORD_RATIO)))
        model = scratch.save(counts.select("word", evidence.alias("evidence"), F.log(likely["t"] / likely["o"]).alias("weight"))
                             .where(F.col("evidence") >= EVIDENCE).where(F.abs("weight") >= wide).select("word", "weight"), "model")
        fitted = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(1), np.zeros(1))
        if model.count() > MODEL_WORDS:
            fitted.table = model.checkpoint()
        else:
            fitted.hashes, fitted.weights = _by_hash(model.toPandas())
        bins = _measured(texts, fitted, lambda d: np.round(d, 2)).groupBy("value", "toxic").count().collect()
        fitted.values, fitted.shares = rising_shares([(b["value"], b["toxic"], b["count"]) for b in bins])
        return fitted


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row, from its whole text. Null and empty texts score as texts of ordinary words."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    values, shares = model.values, model.shares
    scored = _measured(texts, model, lambda d: np.interp(d, values, shares))
    return scored.select(F.col("id").alias(id_column), F.col("value").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_toxicity(documents, train_toxicity(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
