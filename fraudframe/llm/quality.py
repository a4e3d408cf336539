"""Document quality by attention-based multiple-instance learning.

A label belongs to a whole document, but a few passages may decide it. Every document is
divided into passages, each passage is encoded by what kinds of characters it is written
in, and a gated attention learns from the document labels alone which passages count. The
score comes from the attention-weighted sum of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.wordarrays import pieces, text_buffer, word_hashes, words
from fraudframe.sources.ingest import table_path

# Labelled documents that a model is fitted on, at most.
TRAIN_DOCUMENTS = 6000

PASSAGE_WORDS = 50

# A model is fitted on this many passages of each document at most, evenly spread. Scores use all passages.
TRAIN_PASSAGES = 64

HIDDEN = 12
ROUNDS = 400
KEEP_SCORE = 0.7

# Kinds of bytes: each ASCII sign by itself, capitals, small letters, digits, control bytes, the rest.
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND = np.full(256, len(_SIGNS) + 3)
_KIND[_SIGNS] = np.arange(len(_SIGNS))
_KIND[65:91], _KIND[97:123], _KIND[48:58] = len(_SIGNS), len(_SIGNS) + 1, len(_SIGNS) + 2
_KIND[128:] = len(_SIGNS) + 4
KINDS = len(_SIGNS) + 5
# Besides these: word length, number of words, and how many words repeat the one before.
FEATURES = KINDS + 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and where each text's passages begin.

    Every text has at least one passage; that of a text without words is all zero.
    """
    data, offsets = text_buffer(texts)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    counts = np.diff(np.searchsorted(np.flatnonzero(first), offsets))
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    start = np.append(0, np.cumsum(passages))
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    passage = start[text] + within // PASSAGE_WORDS
    of_byte = passage[(np.cumsum(first) - 1)[inside]]
    kinds = np.bincount(of_byte * KINDS + _KIND[data[inside]], minlength=start[-1] * KINDS).reshape(-1, KINDS)
    total = kinds.sum(axis=1, keepdims=True)
    n_words = np.bincount(passage, minlength=start[-1])[:, None]
    rates = np.sqrt(kinds / np.maximum(total, 1))
    length = np.log1p(total / np.maximum(n_words, 1))
    hashes = word_hashes(words(texts)[0])
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(passage, again, minlength=start[-1])[:, None] / np.maximum(n_words, 1)
    return np.hstack([rates, length, np.log1p(n_words) / 4, repeats]).astype(np.float32), start


@dataclass
class AttentionModel:
    """Weights of the encoder, the two gates of the attention and the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode0"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (view * gate) @ w["attend"]
        document = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        share = np.exp(energy - np.maximum.reduceat(energy, begins[:-1])[document])
        share /= np.add.reduceat(share, begins[:-1])[document]
        pooled = np.add.reduceat(share[:, None] * h, begins[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out0"], -30, 30)))
        return {"x": x, "h": h, "view": view, "gate": gate, "document": document, "share": share, "pooled": pooled, "score": score}

    def gradients(self, x: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, begins)
        error = (f["score"] - labels) / len(labels)
        to_pooled = error[:, None] * w["out"]
        along = to_pooled[f["document"]]
        to_share = (along * f["h"]).sum(axis=1)
        mean = np.add.reduceat(f["share"] * to_share, begins[:-1])[f["document"]]
        to_energy = (f["share"] * (to_share - mean))[:, None]
        to_view = to_energy * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_energy * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_h = f["share"][:, None] * along + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {"encode": f["x"].T @ to_h, "encode0": to_h.sum(axis=0), "view": f["h"].T @ to_view,
                "gate": f["h"].T @ to_gate, "attend": ((f["view"] * f["gate"]) * to_energy).sum(axis=0),
                "out": f["pooled"].T @ error, "out0": error.sum(keepdims=True)}


def fit(x: np.ndarray, begins: np.ndarray, labels: np.ndarray, seed: int = 3) -> AttentionModel:
    """Fit by Adam over all given documents in every round."""
    rng, width = np.random.default_rng(seed), x.shape[1]
    shapes = {"encode": (width, HIDDEN), "encode0": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "out": (HIDDEN,), "out0": (1,)}
    weights = {k: rng.normal(0, 0.3 / np.sqrt(s[0]), s) if k[-1] != "0" else np.zeros(s) for k, s in shapes.items()}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 0.01, weights)
    slow, fast = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, ROUNDS + 1):
        for k, g in model.gradients(x, begins, labels).items():
            g = g + 1e-4 * weights[k]
            slow[k] += 0.1 * (g - slow[k])
            fast[k] += 0.01 * (g * g - fast[k])
            weights[k] -= 0.02 * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> AttentionModel | None:
    """A model from ``labels(id, label)`` of 0 and 1; ``None`` without labelled documents.

    Fitted on the ``TRAIN_DOCUMENTS`` labelled documents with the smallest hashes. Only
    their passage features reach the driver, at most ``TRAIN_PASSAGES`` rows for each.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAIN_DOCUMENTS))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            x, begins = encode_passages(piece.column("text"))
            rows = [x[np.linspace(a, b - 1, min(b - a, TRAIN_PASSAGES)).astype(int)].astype("<f4").tobytes()
                    for a, b in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("label"), pa.array(rows, pa.binary())],
                                             ["id", "label", "x"])

    # The chosen rows are few by their limit, so every executor may hold them.
    rows = (texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("long"), F.col("label").cast("int"), "text")
            .mapInArrow(encode, "id long, label int, x binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.id, r.x))
    parts = [np.frombuffer(r.x, "<f4").reshape(-1, FEATURES) for r in rows]
    begins = np.append(0, np.cumsum([len(p) for p in parts]))
    return fit(np.concatenate(parts).astype(np.float64), begins, np.array([r.label for r in rows], float))


def score_quality(documents: DataFrame, model: AttentionModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, score) for every row, from its whole text; 0.5 for all if there is no model.

    A null or empty text is scored as one empty passage. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            x, begins = encode_passages(piece.column("text"))
            scores = model.forward(x, begins)["score"] if model else np.full(piece.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(scores, pa.float64())], [id_column, "score"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(score, f"`{id_column}` long, score double")


def keep_good(documents: DataFrame, model: AttentionModel | None, least: float = KEEP_SCORE, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``, with all their columns.

    Without a model nothing is dropped.
    """
    if model is None:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            yield piece.filter(pa.array(model.forward(*encode_passages(piece.column(text_column)))["score"] >= least))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_quality(documents, train_quality(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
