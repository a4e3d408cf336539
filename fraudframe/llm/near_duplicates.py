"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

Each text becomes its set of word shingles. Under every random permutation of the
shingle hashes both the smallest and the largest value are kept, so one hash evaluation
gives two signature values. Bands of the signature name buckets; texts that share a
bucket are compared.

Large groups of near copies are not compared pair by pair. One well-connected text of
each bucket is its pivot, and every other member is compared with the pivot. Links to
pivots join most of a group. What remains apart is then compared across components, but
only pairs whose known overlaps with their pivot, and numbers of shingles found nowhere
else, still allow the wanted similarity. Both bounds are exact, so no link is lost to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.components import components
from fraudframe.llm.wordarrays import SHINGLE_WORDS, mixed, pieces, shingles
from fraudframe.session import Scratch
from fraudframe.sources.ingest import table_path

# 48 bands of 5 values: two texts of similarity 0.75 share no bucket with probability
# (1 - 0.75 ** 5) ** 48, about 2 in a million.
BANDS = 48
BAND_VALUES = 5

# Members of one pivot that are compared with all others in one task.
SLICE_MEMBERS = 1000

_rng = np.random.default_rng(7)
_PERMUTATIONS = BANDS * BAND_VALUES // 2
_MASKS = _rng.integers(0, 2**32, _PERMUTATIONS, dtype=np.uint32)
_FACTORS = _rng.integers(0, 2**31, _PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_keys(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Bucket keys, one row per non-empty set; ``begins`` holds where each such set starts."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((2, _PERMUTATIONS, len(begins)), np.uint64)
    for k in range(_PERMUTATIONS):
        permuted = (short ^ _MASKS[k]) * _FACTORS[k]
        signature[0, k] = np.minimum.reduceat(permuted, begins)
        signature[1, k] = np.maximum.reduceat(permuted, begins)
    bands = signature.reshape(BANDS, BAND_VALUES, len(begins))
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(begins), axis=1)
    for value in range(BAND_VALUES):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, value])
    return keys.T.copy()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        values, begins = shingles(piece.column("text"))
        sizes = np.diff(begins)
        full = np.flatnonzero(sizes)
        keys = band_keys(values, begins[:-1][full]) if len(full) else np.zeros((0, BANDS), np.uint64)
        digests: list[bytes | None] = [None] * len(sizes)
        for i in full:
            digests[i] = xxhash.xxh3_128_digest(values[begins[i]:begins[i + 1]])
        offsets = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), bands],
            ["id", "n", "same", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        values, begins = shingles(piece.column("text"))
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(values.view(np.int64)))],
            ["id", "shingles"])


def _similar(overlap: Column, n: Column, m: Column) -> Column:
    """Whether overlap / (n + m - overlap) is 0.75 or more, in whole numbers."""
    return overlap * 7 >= (n + m) * 3


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b, ...)`` with the sizes of both shingle sets and of their intersection."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumns({"n": F.size("x"), "m": F.size("y"), "overlap": F.size(F.array_intersect("x", "y"))})
            .drop("x", "y"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``documents``.

    Texts link when their sets of five-word shingles have a Jaccard similarity of 0.75
    or more; ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row whose id that is. A text of fewer words is one shingle. Null and empty texts
    have no shingles and link with nothing. Rows that repeat an id and a text are all
    returned, with equal results; a row without an id is returned as kept, in a component
    of its own that has no id. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    with Scratch(spark, "near-duplicates") as scratch:
        sketches = scratch.save(texts.mapInArrow(_sketch, "id long, n long, same binary, bands array<long>"), "sketches")
        # Equal sets are one class; its smallest id stands for all of them.
        classes = (sketches.where("same is not null and id is not null").groupBy("same")
                   .agg(F.min(F.struct("id", "bands")).alias("first")).select("same", "first.*"))
        classes = scratch.save(classes, "classes")
        members = classes.select("id", F.explode("bands").alias("bucket"))
        shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        members = scratch.save(members.join(shared, "bucket"), "members")
        nearby = members.groupBy("id").agg(F.sum("size").alias("nearby"))
        sets = texts.join(nearby.select("id").hint("shuffle_hash"), "id", "left_semi").mapInArrow(
            _sets, "id long, shingles array<long>")
        sets = scratch.save(sets.dropDuplicates(["id"]), "sets")

        # Shingles that no other compared text has cannot be part of an overlap.
        alone = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
                 .agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1")
                 .groupBy("id").agg(F.count("*").alias("alone")))
        able = (sets.select("id", F.size("shingles").alias("n")).join(nearby, "id").join(alone, "id", "left")
                .select("id", "nearby", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"), "n")
                .where("common * 4 >= n * 3"))
        able = scratch.save(able, "able")
        members = members.join(able, "id").select("bucket", "id", "nearby")
        pivots = members.groupBy("bucket").agg(F.max(F.struct("nearby", "id")).alias("top")).select("bucket", "top.id")
        stars = (members.select("bucket", F.col("id").alias("a")).join(pivots.withColumnRenamed("id", "b"), "bucket")
                 .where("a <> b").select("a", "b").distinct())
        stars = scratch.save(_overlaps(stars, sets), "stars")
        first = components(stars.where(_similar(F.col("overlap"), F.col("n"), F.col("m"))), scratch, "first")

        rest = scratch.save(_apart(stars, able, first), "apart")
        rest = _overlaps(rest, sets).where(_similar(F.col("overlap"), F.col("n"), F.col("m")))
        second = components(rest.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")), scratch, "second")

        joined = first.join(second.select(F.col("id").alias("component"), F.col("component").alias("whole")),
                            "component", "left")
        labels = joined.select("id", F.coalesce("whole", "component").alias("component_id"))
        classes = scratch.save(classes.select("same", "id").join(labels, "id", "left")
                               .select("same", F.coalesce("component_id", "id").alias("component_id")), "labels")
        return (sketches.select("id", "n", "same").join(classes, "same", "left")
                .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                        F.coalesce("component_id", "id").alias("component_id"))
                .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
                .checkpoint())


def _apart(stars: DataFrame, able: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs around one pivot that lie in different components and may still be similar.

    An overlap of two texts is at most the smaller of their overlaps with the pivot plus
    the smaller number of common shingles that each has besides. Members outside the
    pivot's own component are dealt into slices, and each slice meets the pivot's members.
    """
    around = (stars.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "overlap")
              .join(able.select("id", "common", "n"), "id").join(parts, "id", "left")
              .withColumn("part", F.coalesce("component", "id"))
              .join(parts.select(F.col("id").alias("pivot"), F.col("component").alias("centre")), "pivot", "left")
              .withColumn("outside", F.col("part") != F.coalesce("centre", "pivot"))
              .select("pivot", "id", "part", "outside", "n", F.col("overlap").cast("long").alias("overlap"),
                      (F.col("common") - F.col("overlap")).alias("besides")))
    slices = (around.where("outside").groupBy("pivot").agg(F.count("*").alias("count"))
              .select("pivot", F.ceil(F.col("count") / SLICE_MEMBERS).cast("int").alias("slices")))
    around = around.join(slices, "pivot")
    x = around.where("outside").withColumn("slice", F.pmod(F.hash("id"), "slices")).alias("x")
    y = around.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).alias("y")
    most = F.least("x.overlap", "y.overlap") + F.least("x.besides", "y.besides")
    return (x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.slice") == F.col("y.slice"))
                   & (F.col("x.part") != F.col("y.part")) & (~F.col("y.outside") | (F.col("x.id") < F.col("y.id")))
                   & _similar(most, F.col("x.n"), F.col("y.n")))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"),
                    F.least("x.part", "y.part").alias("part_a"), F.greatest("x.part", "y.part").alias("part_b"))
            .distinct())


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(documents, id_column, text_column)
    return (documents.join(groups.where("not kept").select(id_column), id_column, "left_anti")
            .select(documents.columns).dropDuplicates([id_column, text_column]))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, one row per document."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
