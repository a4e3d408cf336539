"""Mix sources of documents to target weights without repeating any source too often.

Capped water-filling: every source gets its weight's share of the wanted size; a source
whose share is above its cap (its size times the most epochs) is held at the cap, and the
excess goes to the others by weight until no share is above its cap. Whole repetitions take
every document; a last part of a repetition takes the documents with the smallest seeded
hashes. Everything is DataFrame work; only two sums per step of the filling reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudframe.session import Scratch
from fraudframe.sources.ingest import table_path

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 11

# Hash ranges among which the last part of a repetition is cut off.
CUTS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked_sources(sizes: DataFrame, scratch: Scratch) -> DataFrame:
    """``sizes(source, source_size)`` with each source's place by code point, null last.

    The table is range-partitioned, so a place is the row number within a partition plus
    the rows of the partitions before; no task sees all sources.
    """
    parts = scratch.save(sizes.repartitionByRange(F.col("source").asc_nulls_last())
                         .withColumn("part", F.spark_partition_id()), "sources")
    before = (parts.groupBy("part").agg(F.count("*").alias("rows"))
              .select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before")))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return (parts.withColumn("within", within).join(before, "part")
            .select("source", "source_size", (F.col("before") + F.col("within") - 1).alias("place")))


def water_level(sources: DataFrame, total: int) -> float:
    """The size per unit of weight at which capped shares add up to ``total``.

    ``sources`` has weight and cap. Caps below the level are spent; the level rises with
    each step until it meets no further cap, at most one step per source.
    """
    level = -1.0
    while True:
        spent = F.col("cap") <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum(F.when(spent, F.col("cap"))).alias("caps"),
                          F.sum(F.when(~spent, F.col("weight"))).alias("weights")).first()
        if not row.weights:
            return level
        new = (total - (row.caps or 0)) / row.weights
        if new <= level:
            return level
        level = new


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(id, size, source_size, target, copies, taken) for every row of ``documents``.

    Sources in code-point order (null last) take the weights in turn, from the start again
    after the last. The mix is as large as the input, measured in words. ``copies`` says how
    often a document occurs in the mix and ``taken`` is its size times that. The documents
    of a last part are chosen by a hash of id and seed, so a rerun takes the same ones, and
    rows that repeat an id go together. Null texts have size 0; an empty table gives no rows.
    """
    spark = documents.sparkSession
    with Scratch(spark, "source-mix") as scratch:
        rows = scratch.save(documents.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(CUTS * CUTS)).alias("draw")), "rows")
        sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        given = F.array(*[F.lit(w) for w in weights])
        sources = (ranked_sources(sizes, scratch)
                   .withColumn("weight", F.get(given, F.pmod(F.col("place"), F.lit(len(weights))).cast("int")))
                   .withColumn("cap", F.col("source_size") * max_epochs))
        sources = scratch.save(sources, "ranked")
        total = sources.agg(F.sum("source_size")).first()[0] or 0
        level = water_level(sources, total)
        share = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level))
        sources = (sources.withColumn("target", F.when(F.col("source_size") > 0, share).otherwise(0.0))
                   .withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
                   .withColumn("whole", F.floor("epochs"))
                   .withColumn("part", (F.col("epochs") - F.col("whole")) * F.col("source_size")))
        sources = scratch.save(sources.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "targets")
        rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

        # The cut lies in one coarse range of hashes, and within it after one fine range.
        coarse = _cut(rows.withColumn("range", F.floor(F.col("draw") / CUTS)), sources.select("key", "part"))
        coarse = scratch.save(coarse, "coarse")
        inside = (rows.join(coarse, "key").where(F.floor(F.col("draw") / CUTS) == F.col("range"))
                  .select("key", "size", F.pmod("draw", F.lit(CUTS)).alias("range")))
        fine = _cut(inside, coarse.select("key", F.col("missing").alias("part")))
        fine = fine.select("key", F.col("range").alias("fine"), "missing", "mass")
        limits = (sources.join(coarse.select("key", "range"), "key", "left").join(fine, "key", "left")
                  .select("key", "source_size", "target", "whole",
                          # A range that would overshoot by more than it now lacks stays out.
                          (F.col("range") * CUTS + F.col("fine") + F.when(F.col("missing") * 2 >= F.col("mass"), 1).otherwise(0))
                          .alias("limit")))
        limits = scratch.save(limits, "limits")
        copies = (F.col("whole") + F.when(F.col("draw") < F.col("limit"), 1).otherwise(0)).cast("int")
        return (rows.join(limits, "key").withColumn("copies", copies)
                .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies",
                        (F.col("size") * F.col("copies")).alias("taken")).checkpoint())


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as ``mix_sources`` says."""
    copies = (mix_sources(documents, id_column=id_column, **settings).select(F.col(id_column).alias("id"), "copies")
              .dropDuplicates(["id"]).where("copies > 0"))
    rows = documents.select(F.struct("*").alias("row"))  # columns of any name
    return (rows.join(copies, F.col("row")[id_column].eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def _cut(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per key the range in which the running size passes ``part``, and what is missing before it.

    ``rows`` has key, range and size. Sizes are summed per range first, so the running sum
    sees at most ``CUTS`` rows of a key.
    """
    sums = rows.groupBy("key", "range").agg(F.sum("size").alias("mass"))
    running = F.sum("mass").over(Window.partitionBy("key").orderBy("range"))
    return (sums.withColumn("upto", running).join(wanted, "key")
            .where((F.col("upto") >= F.col("part")) & (F.col("upto") - F.col("mass") < F.col("part")))
            .select("key", "range", "mass", (F.col("part") - F.col("upto") + F.col("mass")).alias("missing")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each row of ``documents`` occurs in a mix of the same size by source weights."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
