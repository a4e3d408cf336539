"""Licence notices and full licence texts inside documents, found by MinHash over overlapping text windows.

Each text is cut into overlapping windows about as long as a known notice. The MinHash
bands of a window retrieve the notices it may hold, and exact containment of the notice's
five-word shingles decides. Notices of fewer words are looked for as they are. Everything
is DataFrame work without Python in the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from importlib.resources import files
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.session import Scratch
from fraudframe.sources.ingest import table_path

# Common licence notices by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "All-Rights-Reserved": "All rights reserved.",
    "Some-Rights-Reserved": "Some rights reserved.",
    "No-Rights-Reserved": "No rights reserved.",
}

# Full licence texts without title and copyright line; BSD has two clauses, which longer variants hold too.
FULL_TEXTS = {name: files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")
              for name in ("MIT", "BSD", "Apache-2.0")}

SHINGLE_WORDS = 5
CONTAINMENT = 0.75

# 16 bands of 2 values: a window of similarity 0.75 is missed with probability
# (1 - 0.75 ** 2) ** 16, about 2 in a million.
BANDS = 16
BAND_VALUES = 2

_FACTORS = [int(f) * 2 + 1 for f in np.random.default_rng(4).integers(1, 2**30, BANDS * BAND_VALUES)]


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``size`` words; shorter texts have one for all their words."""
    last = F.greatest(F.size(words) - size + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.array_join(F.slice(words, i, size), " ")))


def bands(shingles: Column) -> Column:
    """Hashes of the bands of a set's MinHash signature.

    A permutation multiplies the upper 31 bits of a hash, which stays within 64 bits.
    """
    factors = F.array(*[F.lit(factor).cast("long") for factor in _FACTORS])
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.transform(
        F.slice(factors, k * BAND_VALUES + 1, BAND_VALUES), lambda factor: F.array_min(
            F.transform(shingles, lambda s: F.pmod(F.shiftrightunsigned(s, 33) * factor, F.lit(2**31 - 1)))))))


def _constant(hashes: Iterable[int]) -> Column:
    """An array of hashes as one constant, however many they are."""
    return F.split(F.lit(" ".join(map(str, hashes))), " ").cast("array<long>")


def text_windows(shingles: Column, words: int, step: int) -> Column:
    """Windows that begin at every ``step``-th word and hold any run of ``words`` words whole."""
    return F.transform(F.sequence(F.lit(1), F.size(shingles), F.lit(step)),
                       lambda at: F.struct(F.lit(words).alias("length"), at.alias("at"), F.slice(shingles, at, words - SHINGLE_WORDS + step).alias("part")))


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _key_words(notices: Iterable[tuple[str, str]]) -> list[str]:
    """Few words of every notice without which a text has less than ``CONTAINMENT`` of its shingles."""
    keys = set()
    for _, text in notices:
        words = _words(text)
        shingles = left = {tuple(words[k:k + SHINGLE_WORDS]) for k in range(max(1, len(words) - SHINGLE_WORDS + 1))}
        while len(left) / len(shingles) >= CONTAINMENT:
            counts = Counter(w for shingle in left for w in set(shingle))
            # Long words are rare in other texts.
            key = max(counts, key=lambda w: (min(len(w), 7), counts[w], len(w), w))
            left = {shingle for shingle in left if key not in shingle}
            keys.add(key)
    return sorted(keys)


def find_licenses(documents: DataFrame, notices: Iterable[tuple[str, str]] = (*NOTICES.items(), *FULL_TEXTS.items()),
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, license, containment, first_word) for every licence of which a document holds a notice or the text.

    ``notices`` are pairs of a licence and a text to look for. It is held if one window has at
    least 0.75 of its five-word shingles, or all its words if it has fewer than five, whatever the
    case and punctuation; ``first_word`` is where the first best window begins. Documents
    without a notice, and null and empty texts, have no row. Rows that repeat an id are
    one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    notices = [(name, text, len(_words(text))) for name, text in notices if _words(text)]
    known = spark.createDataFrame(notices, "license string, notice string, length int").where(F.col("length") >= SHINGLE_WORDS)
    known = known.withColumn("wanted", shingle_hashes(word_list(F.col("notice"))))
    wanted = {r.length: r.wanted for r in known.groupBy("length").agg(F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("wanted")).collect()}
    # Windows overlap so far that one has a whole notice and few words besides.
    steps = {n: max(1, (n - SHINGLE_WORDS + 1) // 4) for n in sorted(wanted)}
    keys = rf"(?<![\p{{L}}\p{{N}}])({'|'.join(_key_words((name, text) for name, text, _ in notices))})(?![\p{{L}}\p{{N}}])"

    with Scratch(spark, "licenses") as scratch:
        # Saved after each step, so that no later one repeats its work on arrays.
        texts = scratch.save(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                             .where(F.lower("text").rlike(keys)).select("id", word_list(F.col("text")).alias("words")), "words")
        short = [F.struct(F.lit(name).alias("license"), F.lit(1.0).alias("containment"),
                          F.array_position(shingle_hashes(F.col("words"), n), F.xxhash64(F.lit(" ".join(_words(text))))).alias("at"))
                 for name, text, n in notices if n < SHINGLE_WORDS]
        none = spark.createDataFrame([], texts.select("id").schema.add("license", "string").add("containment", "double").add("at", "long"))
        found = texts.select("id", F.inline(F.array(*short))).where(F.col("at") > 0) if short else none
        if steps:
            texts = scratch.save(texts.select("id", shingle_hashes(F.col("words")).alias("shingles")), "shingles")
            texts = texts.where(F.arrays_overlap("shingles", _constant({s for own in wanted.values() for s in own})))
            windows = F.flatten(F.array(*[text_windows(F.col("shingles"), n, step) for n, step in steps.items()]))
            # Equal minima need a common shingle, so other windows cannot share a band.
            shared = reduce(or_, [(F.col("window.length") == n) & F.arrays_overlap("window.part", _constant(own)) for n, own in wanted.items()])
            windows = scratch.save(texts.select("id", F.explode(windows).alias("window")).where(shared).select("id", "window.*"),
                                   "windows").withColumn("band", F.explode(bands(F.col("part"))))
            candidates = windows.join(F.broadcast(known.select("license", "length", "wanted", F.explode(bands(F.col("wanted"))).alias("band"))),
                                      ["length", "band"])
            share = F.size(F.array_intersect("part", "wanted")) / F.size(F.array_distinct("wanted"))
            found = found.union(candidates.select("id", "license", share.alias("containment"), "at").where(F.col("containment") >= CONTAINMENT))
        return (found.groupBy("id", "license").agg(F.max(F.struct("containment", (-F.col("at")).alias("at"))).alias("best"))
                .select(F.col("id").alias(id_column), "license", "best.containment", (-F.col("best.at") - 1).alias("first_word"))
                .checkpoint())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
