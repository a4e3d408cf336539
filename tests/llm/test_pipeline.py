"""The stages of the corpus pipeline on odd rows made up for the test, each judged on its own input."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

# Names that the stages use themselves.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, copies int, mixed string, copy int, id string, "
           "row int, item_id long, score double, kept boolean, part int")


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 4 > 0), 0) for i in range(40)] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    benchmark = [(0, prose(7, 30)), (1, None), (2, "")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark):
    texts = {i: "#$% 00 " * 40 if i % 4 == 0 else prose(100 + i) for i in range(40)}
    texts |= {50: texts[1], 51: texts[1] + " end", 52: prose(900) + " " + prose(7, 30) + " " + prose(901), 53: None, 54: "", 55: "one"}
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None) for i, t in texts.items()]
    rows += [rows[2], (None, prose(999), None, None)]
    return spark.createDataFrame([(*r, 1, 2, "m", 3, "i", 4, 5, 0.5, True, 6) for r in rows], COLUMNS)


def test_stages_on_odd_rows(spark, tables):
    docs = documents(spark)
    stages = [stage for _, stage in pipeline.STAGES]

    def kept(stage) -> list:
        result = stage(spark, docs, tables)
        assert result.schema == docs.schema
        rows = result.collect()
        assert set(rows) <= given
        return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))

    given = set(docs.collect())
    everything = sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))
    good = kept(stages[0])
    assert not {i for i in range(0, 40, 4)} & set(good) and {i for i in range(40) if i % 4} <= set(good)
    # The texts of signs are alike too; documents without text are no duplicates.
    assert kept(stages[1]) == [0, *[i for i in range(40) if i % 4], 52, 53, 54, 55, None]
    assert kept(stages[2]) == [i for i in everything if i != 52]
    mixed = kept(stages[3])
    assert max(map(mixed.count, mixed)) <= 2 * 3
    written = stages[4](spark, docs, tables).collect()
    assert len(written) == len(everything) and len({r.folder for r in written}) == 1
    assert os.path.isdir(written[0].folder.removeprefix("file:"))


def test_stages_on_an_empty_table(spark, tables):
    docs = documents(spark).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).collect() == []
