"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix, encode.

``run(spark, sf_dir)`` applies the stages to the table ``documents`` of a folder. What a
stage keeps is written as Parquet and is all that the next one reads, so executors lost in
one stage cost no work of the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.decontamination import find_leaks
from fraudframe.llm.near_duplicates import drop_near_duplicates
from fraudframe.llm.quality import keep_good, train_quality
from fraudframe.llm.source_mixing import mixed_documents
from fraudframe.llm.token_files import TOKENIZER_FILE, token_file_digest
from fraudframe.session import fresh_work_path
from fraudframe.sources.ingest import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return keep_good(docs, train_quality(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of ``benchmark``."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; one row per document with its place and the files' folder."""
    folder = fresh_work_path(spark, "corpus-tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_file_digest(docs, path, folder).withColumn("folder", F.lit(folder))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of each near-duplicate group", keep_one_of_each),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources to target weights", mix_by_source),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the result of the last."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
