"""Quality and toxicity models: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from fraudframe.llm import toxicity
from fraudframe.llm.quality import AttentionModel, document_quality, encode_passages, fit, score_quality, train_quality
from fraudframe.llm.toxicity import document_toxicity, score_toxicity, train_toxicity


def held_out_shares(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scores.where("held_out").join(labels, "doc_id").where(f"{label} is not null").collect()
    return [np.mean([r.predicted == value for r in rows if r[label] == value]) for value in (0, 1)]


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bad, good = held_out_shares(spark, folder, document_quality(spark, folder), "quality")
    assert bad >= 0.9 and good >= 0.98


def test_toxicity_of_held_out_documents(spark, data_root):
    # Rare inflected insults need more text than this table has; plain ones must be found.
    folder = os.path.join(data_root, "sf0.1")
    clean, toxic = held_out_shares(spark, folder, document_toxicity(spark, folder), "toxic")
    assert clean >= 0.99 and toxic >= 0.75


def test_passages_keep_their_length_in_long_texts():
    # Made up: one passage of signs among a hundred of words.
    texts = pa.array([" ".join(["word"] * 2500 + ["#$%"] * 50 + ["word"] * 2500), None, "a b"])
    features, begins = encode_passages(texts)
    assert begins.tolist() == [0, 101, 102, 103]
    alone, _ = encode_passages(pa.array([" ".join(["#$%"] * 50)]))
    assert np.abs(features[50] - alone[0]).max() < 0.03 and not features[101].any()


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, begins, labels = rng.normal(size=(9, 4)), np.array([0, 3, 4, 9]), np.array([1.0, 0.0, 1.0])
    model = fit(x, begins, labels)

    def loss(m: AttentionModel) -> float:
        p = m.forward(x, begins)["score"]
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    model.weights = {k: rng.normal(size=v.shape) * 0.3 for k, v in model.weights.items()}
    for name, gradient in model.gradients(x, begins, labels).items():
        at = tuple(0 for _ in gradient.shape)
        model.weights[name][at] += 1e-5
        up = loss(model)
        model.weights[name][at] -= 2e-5
        down = loss(model)
        model.weights[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-6


def test_toxic_phrase_of_ordinary_words(spark, monkeypatch):
    # Made up: both words stand in every text, but next to each other in toxic ones only.
    rng, rows = random.Random(5), []
    for i in range(600):
        words = [f"v{chr(97 + rng.randrange(20))}{chr(97 + rng.randrange(15))}" for _ in range(40)]
        words[rng.randrange(1, 18)], words[rng.randrange(20, 38)] = "drop", "dead"
        if i % 6 == 0:
            words[10:12] = ["drop", "dead"]
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = train_toxicity(df, labels)
    for r in score_toxicity(df.where("doc_id >= 400"), model).collect():
        assert (r.score >= 0.7) == (r.doc_id % 6 == 0)
    monkeypatch.setattr(toxicity, "MODEL_WORDS", len(model.hashes))  # pairs are counted in more blocks
    again = train_toxicity(df, labels)
    assert again.hashes.tolist() == model.hashes.tolist() and np.allclose(again.weights, model.weights)


def test_toxicity_uses_all_expressions_beyond_one_block(spark, monkeypatch):
    # Made up: every toxic text has one of six words of its own, so that each word counts.
    rng, rows = random.Random(7), [(600, None), (601, ""), (602, "word")]
    for i in range(600):
        words = [f"v{chr(97 + rng.randrange(20))}{chr(97 + rng.randrange(15))}" for _ in range(rng.randrange(5, 60))]
        if i % 6 == 0:
            words[rng.randrange(len(words))] = f"bad{chr(97 + i // 6 % 6) * 3}"
        rows += [(i, " ".join(words))] * (1 + i % 2)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(500)], "doc_id long, toxic int")
    model = train_toxicity(df, labels)
    whole = sorted((r.doc_id, r.score) for r in score_toxicity(df, model).collect())
    monkeypatch.setattr(toxicity, "MODEL_WORDS", len(model.hashes) // 3)
    parts = sorted((r.doc_id, r.score) for r in score_toxicity(df, train_toxicity(df, labels)).collect())
    assert len(model.hashes) >= 6 and len(parts) == len(rows)
    assert np.allclose(np.array(parts, float), np.array(whole, float))
    assert all((score >= 0.7) == (i % 6 == 0) for i, score in parts if i < 600)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word " * 40_000), (None, "no id"), (5, "é"), (5, "é")]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, None), (2, None, 1), (4, 0, 0), (9, 1, 1), (5, 3, 0)], "doc_id long, quality int, toxic int")
    for labels in (none, some):
        for result in (score_quality(df, train_quality(df, labels)), score_toxicity(df, train_toxicity(df, labels))):
            scores = [r.score for r in result.collect()]
            assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert score_quality(df.limit(0), None).collect() == []
