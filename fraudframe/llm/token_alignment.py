"""Alignment of the tokens of two tokenizers over whole texts.

Offsets at which tokens of both end cut a text into groups. Texts are aligned in byte
ranges. A range yields a fragment: an open prefix up to the first place where both tokenizers
can be cut for certain, the closed tokens from there on, and an open suffix after the last
such place. Two neighbouring fragments make one: the suffix of the first and the prefix of
the second are encoded together. That operation is associative, so the ranges of a long text
are encoded in separate tasks and put together as a tree, with the same tokens as those of
the whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.token_files import WordEncoder, word_borders
from fraudframe.llm.wordarrays import pieces, text_buffer
from fraudframe.session import Scratch, arrow_batches
from fraudframe.sources.ingest import table_path

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Bytes of a text that one task encodes at once; longer texts are put together from fragments.
RANGE_BYTES = 1 << 16
# Fragments that one step of the tree puts together.
JOINED = 8

# Words that are remembered at most, and the longest of them; words encoded in one call.
KNOWN_WORDS = 120_000
LONG_WORD = 200
LINES = 2000

# Bytes of short texts that are encoded at once.
ENCODE_BYTES = 1 << 20
# Texts that Spark and Python hand each other at once.
BATCH_ROWS = 300
# Tokens turned into arrays at once; pairs of ids sent to the executors at once.
PIECE_TOKENS = 1 << 18
PAIRS = 4_000_000
# Different pairs that a task counts before it hands them on.
HELD_PAIRS = 1_000_000

ALIGNED = "a_ids array<int>, b_ids array<int>"
FRAGMENT = f"text long, part long, cut boolean, prefix binary, {ALIGNED}, suffix binary, wrong boolean"


# --- encoding -----------------------------------------------------------------------------

class PairEncoder:
    """Token ids of two tokenizers for texts that begin with a space.

    The first is a byte-level tokenizer of the tokenizers library, the second a sentencepiece
    model that spells unknown characters as bytes. Neither joins a word to the space after it,
    so words are encoded once and remembered.
    """

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers.pre_tokenizers import ByteLevel

        self.a_words = WordEncoder(a_path)
        self.a = self.a_words.tokenizer
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        # Byte-level vocabularies write printable bytes as they are and the others in order from U+0100 on.
        other = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
        byte = {c: ord(c) if ord(c) < 256 else other[ord(c) - 256] for c in ByteLevel.alphabet()}
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = [b"" if i in special else bytes(byte[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else b"" if self.b.is_control(i) or self.b.is_unknown(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        if any(b" " in t.lstrip(b" ") or b"\n" in t and t != b"\n" for t in self.b_bytes):
            raise ValueError(f"{b_path} has pieces that go beyond a word")
        self.a_sizes = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        self.line_feed = self._b("")[0]
        # Words met lately, and those met before them; what is in neither is forgotten.
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes] | None] = {}

    def _b(self, text: str) -> list[int]:
        """Ids of a line feed and the text; the model puts a space before them."""
        return self.b.encode("\n" + text)[1:]

    def _record(self, word: str, b: list[int]) -> tuple[bytes, bytes] | None:
        """The ids of both as bytes; None if those of a tokenizer don't spell the word."""
        raw, ids = word.encode(), self.a_words.known[word]
        a = np.frombuffer(ids, "<u4").tolist()
        if b"".join([self.a_bytes[i] for i in a]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            return None
        return ids, np.array(b, np.int32).tobytes()

    def _encode(self, words: list[str]) -> dict[str, tuple[bytes, bytes] | None]:
        """New words, one to a line; those that hold line feeds or odd white space alone."""
        self.a_words.learn(words)
        found, plain = {}, []
        for word in words:
            body = word[1:] if word[0] == " " else word
            if not body or "\n" in word or body[0].isspace() or body[-1].isspace():
                found[word] = self._record(word, self._b(word)[1:])
            else:
                plain.append(word)
        for k in range(0, len(plain), LINES):
            lines = plain[k:k + LINES]
            for word, b in zip(lines, _split(self._b("\n".join(lines))[1:], self.line_feed), strict=True):
                found[word] = self._record(word, b)
        return found

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and begins of each text's tokens for both tokenizers, and which texts they don't spell.

        Such texts have no tokens.
        """
        n = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(n + 1, np.int64), np.zeros(0, np.int32), np.zeros(n + 1, np.int64), np.zeros(n, bool)
        borders = word_borders(data, offsets)
        coded = pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(
            np.ascontiguousarray(data))]).dictionary_encode()
        words = coded.dictionary.to_pylist()
        found = self._encode([w for w in words if w not in self.known and w not in self.older])
        found |= {w: self.older[w] for w in words if w in self.older}
        records = [found[w] if w in found else self.known[w] for w in words]
        for word, record in found.items():
            if len(word) <= LONG_WORD:
                if len(self.known) >= KNOWN_WORDS // 2:
                    self.known, self.older = {}, self.known
                self.known[word] = record
        codes = coded.indices.to_numpy()
        first = np.searchsorted(borders, offsets)
        misspelt = np.append(0, np.cumsum(np.array([r is None for r in records])[codes]))
        wrong = np.diff(misspelt[first]) > 0
        ok = ~np.repeat(wrong, np.diff(first))
        result = []
        for side in (0, 1):
            found = [r[side] if r else b"" for r in records]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            counts = sizes[codes] * ok
            ends = np.cumsum(counts)
            at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - counts), counts)
            result += [np.frombuffer(b"".join(found), np.int32)[at], np.append(0, ends)[first]]
        return *result, wrong


def _split(ids: list[int], border: int) -> list[list[int]]:
    found, start = [], 0
    for _ in range(ids.count(border)):
        end = ids.index(border, start)
        found.append(ids[start:end])
        start = end + 1
    return [*found, ids[start:]]


@lru_cache(maxsize=1)
def pair_encoder(a_path: str, b_path: str) -> PairEncoder:
    """The encoder of this Python process; tasks that follow one another share its words."""
    return PairEncoder(a_path, b_path)


# --- fragments of long texts --------------------------------------------------------------

def fragment(encode: PairEncoder, data: bytes) -> dict:
    """The fragment of a byte range: ``cut`` is false if both tokenizers might run through it."""
    raw = np.frombuffer(data, np.uint8)
    cuts = word_borders(raw, np.array([0, len(raw)]))[1:-1] if len(raw) else ()
    if not len(cuts):
        return {"cut": False, "prefix": data, "a_ids": [], "b_ids": [], "suffix": b"", "wrong": False}
    a, _, b, _, wrong = encode(raw[cuts[0]:cuts[-1]], np.array([0, cuts[-1] - cuts[0]]))
    return {"cut": True, "prefix": data[:cuts[0]], "a_ids": a, "b_ids": b, "suffix": data[cuts[-1]:], "wrong": bool(wrong[0])}


def _tokens(encode: PairEncoder, data: bytes) -> tuple[np.ndarray, np.ndarray, bool]:
    a, _, b, _, wrong = encode(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return a, b, bool(wrong[0])


def joined(encode: PairEncoder, fragments: list[dict]) -> dict:
    """One fragment for several that follow one another."""
    prefix, opened, closed_a, closed_b, cut, wrong = [], [], [], [], False, False
    for part in fragments:
        wrong |= part["wrong"]
        if not part["cut"]:
            (opened if cut else prefix).append(part["prefix"])
            continue
        if cut:
            a, b, bad = _tokens(encode, b"".join([*opened, part["prefix"]]))
            closed_a.append(a)
            closed_b.append(b)
            wrong |= bad
        else:
            prefix.append(part["prefix"])
        closed_a.append(part["a_ids"])
        closed_b.append(part["b_ids"])
        cut, opened = True, [part["suffix"]]
    a, b = (np.concatenate(x).astype(np.int32) if x else np.zeros(0, np.int32) for x in (closed_a, closed_b))
    return {"cut": cut, "prefix": b"".join(prefix), "a_ids": a, "b_ids": b, "suffix": b"".join(opened), "wrong": wrong}


def closed(encode: PairEncoder, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a text from the fragment that spans it."""
    a, b, wrong = _tokens(encode, part["prefix"])
    end_a, end_b, bad = _tokens(encode, part["suffix"])
    if part["wrong"] or wrong or bad:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate([a, part["a_ids"], end_a]).astype(np.int32), np.concatenate([b, part["b_ids"], end_b]).astype(np.int32)


def _fragment_row(text: int, part: int, found: dict) -> pa.RecordBatch:
    lists = {k: pa.array([found[k]], pa.list_(pa.int32())) for k in ("a_ids", "b_ids")}
    return pa.RecordBatch.from_arrays(
        [pa.array([text], pa.int64()), pa.array([part], pa.int64()), pa.array([found["cut"]]), pa.array([found["prefix"]], pa.binary()),
         lists["a_ids"], lists["b_ids"], pa.array([found["suffix"]], pa.binary()), pa.array([found["wrong"]])],
        ["text", "part", "cut", "prefix", "a_ids", "b_ids", "suffix", "wrong"])


def _fragments(table: pa.Table) -> list[dict]:
    columns = {k: table.column(k) for k in ("cut", "prefix", "a_ids", "b_ids", "suffix", "wrong")}
    return [{k: v[i].values.to_numpy() if k[1:] == "_ids" else v[i].as_py() for k, v in columns.items()} for i in range(len(table))]


def _long_tokens(scratch: Scratch, texts: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Tokens of the given texts (text: a number, id, bytes: the bytes), encoded in ranges."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, part, data in zip(*(batch.column(k).to_pylist() for k in ("text", "part", "data"))):
                yield _fragment_row(text, part, fragment(pair_encoder(*paths), data))

    def step(key: tuple, table: pa.Table) -> pa.Table:
        found = joined(pair_encoder(*paths), _fragments(table.sort_by("part")))
        return pa.Table.from_batches([_fragment_row(key[0].as_py(), key[1].as_py(), found)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, part in zip(batch.column("text").to_pylist(), _fragments(pa.Table.from_batches([batch]))):
                a, b = closed(pair_encoder(*paths), part)
                yield pa.RecordBatch.from_arrays([pa.array([text], pa.int64()), pa.array([a], pa.list_(pa.int32())),
                                                  pa.array([b], pa.list_(pa.int32()))], ["text", "a_ids", "b_ids"])

    ranges = texts.select("text", F.col("bytes"), F.explode(F.expr(f"sequence(0, (octet_length(bytes) - 1) div {RANGE_BYTES})")).alias("part"))
    ranges = ranges.select("text", "part", F.expr(f"substring(bytes, cast(part * {RANGE_BYTES} + 1 as int), {RANGE_BYTES})").alias("data"))
    parts = scratch.save(ranges.repartition("text", "part").mapInArrow(encode, FRAGMENT), "fragments")
    most = parts.agg(F.max("part")).first()[0] or 0
    while most:
        # Every step is saved: steps in one stage would each keep Python workers of their own.
        most //= JOINED
        parts = parts.groupBy("text", F.expr(f"part div {JOINED}").alias("next")).applyInArrow(step, FRAGMENT)
        parts = scratch.save(parts, f"joined-to-{most}")
    return parts.mapInArrow(finish, f"text long, {ALIGNED}")


# --- alignment ----------------------------------------------------------------------------

def align_tokens(scratch: Scratch, documents: DataFrame, paths: tuple[str, str], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The token ids of both tokenizers for every text, with a number for each row.

    Returns ``text`` (the number), ``id``, ``a_ids`` and ``b_ids``. The first tokenizer gets a
    space and the text, the second puts that space before the text itself. Special strings are
    plain text. Null and empty texts have no tokens, nor have those that the tokens of either
    don't spell byte for byte. Rows that repeat an id are aligned each on its own. Other
    columns are ignored. The result is a table of ``scratch``; ``token_groups`` cuts it into groups.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "data", ENCODE_BYTES):
            a, a_begins, b, b_begins, _ = pair_encoder(*paths)(*text_buffer(piece.column("data")))
            yield pa.RecordBatch.from_arrays(
                [piece.column("text"), piece.column("id"), pa.ListArray.from_arrays(pa.array(a_begins.astype(np.int32)), pa.array(a)),
                 pa.ListArray.from_arrays(pa.array(b_begins.astype(np.int32)), pa.array(b))], ["text", "id", "a_ids", "b_ids"])

    text = F.col(text_column)
    rows = documents.select(F.monotonically_increasing_id().alias("text"), F.col(id_column).cast("long").alias("id"),
                            F.when(text != "", F.concat(F.lit(" "), text)).alias("data"))
    long = F.coalesce(F.octet_length("data"), F.lit(0)) > RANGE_BYTES
    short = scratch.save(rows.where(~long).mapInArrow(encode, f"text long, id long, {ALIGNED}"), "short")
    # Their numbers are saved with them, as the fragments must agree on them.
    saved = scratch.save(rows.where(long).select("text", "id", F.col("data").cast("binary").alias("bytes")), "long")
    whole = _long_tokens(scratch, saved, paths).join(saved.select("text", "id"), "text")
    return short.unionByName(scratch.save(whole.select("text", "id", "a_ids", "b_ids"), "whole"))


def token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of aligned texts so that each has about ``PIECE_TOKENS`` tokens."""
    for batch in batches:
        ends, start = batch.column("a_ids").offsets.to_numpy(), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_TOKENS, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


class Links:
    """Overlapping tokens of the texts of a batch, in order.

    ``a`` and ``b`` say which tokens overlap, ``both`` where tokens of both end. ``begins`` has
    the first link of each text, ``a_begins`` and ``b_begins`` the first tokens.
    """

    def __init__(self, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a_ids, self.a_begins = _list_parts(batch.column("a_ids"))
        self.b_ids, self.b_begins = _list_parts(batch.column("b_ids"))
        a_ends, b_ends = np.cumsum(a_sizes[self.a_ids]), np.cumsum(b_sizes[self.b_ids])
        marks = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        at = np.flatnonzero(marks)
        marks = marks[at]
        self.a = np.cumsum(marks & 1, dtype=np.int64) - (marks & 1)
        self.b = np.cumsum(marks >> 1, dtype=np.int64) - (marks >> 1)
        self.both = marks == 3
        self.begins = np.searchsorted(at, np.append(0, a_ends)[self.a_begins], "right")

    def pairs(self, b_size: int) -> np.ndarray:
        """Each link's two ids as one number."""
        return self.a_ids[self.a].astype(np.int64) * b_size + self.b_ids[self.b]


def _list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    begins = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy()[begins[0]:begins[-1]], begins - begins[0]


def pair_counts(aligned: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """How many links over all texts hold each pair of ids: pair, n and whether no other pair of its second id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = pair_encoder(*paths), []
        for piece in token_slices(batches):
            found = pc.value_counts(pa.array(Links(piece, encoder.a_sizes, encoder.b_sizes).pairs(len(encoder.b_sizes))))
            held.append(pa.table({"pair": found.field(0), "n": found.field(1)}))
            if sum(map(len, held)) > HELD_PAIRS:
                held = [_summed(held)]
                if len(held[0]) > HELD_PAIRS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _summed(held).to_batches()

    pairs = (aligned.select("a_ids", "b_ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .withColumn("b", F.col("pair") % len(pair_encoder(*paths).b_sizes)))
    best = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("pair").aggregate([("n", "sum")]).rename_columns(["pair", "n"])


def token_groups(links: Links) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each tokenizer every group has."""
    return np.diff(links.a[links.both] + 1, prepend=0), np.diff(links.b[links.both] + 1, prepend=0)


def _group_texts(links: Links, a_size: int, b_size: int, spelt: pa.Array) -> list[str]:
    """Checksum of each text's groups: ids of the first, ``|``, ids of the second, groups divided by ``;``."""
    a_groups, b_groups = token_groups(links)
    a_last, b_last = np.zeros(len(links.a_ids), np.int64), np.zeros(len(links.b_ids), np.int64)
    a_last[np.cumsum(a_groups) - 1] = 1
    b_last[np.cumsum(b_groups) - 1] = 1
    order = np.empty(len(links.a_ids) + len(links.b_ids), np.int64)
    order[np.arange(len(links.a_ids)) + np.repeat(np.cumsum(b_groups) - b_groups, a_groups)] = links.a_ids + a_size * a_last
    order[np.arange(len(links.b_ids)) + np.repeat(np.cumsum(a_groups), b_groups)] = 2 * a_size + links.b_ids + b_size * b_last
    text, ends = text_buffer(spelt.take(pa.array(order)))
    text, ends = text.tobytes(), ends[links.a_begins + links.b_begins].tolist()
    return [hashlib.sha256(text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _spelt(a_size: int, b_size: int) -> pa.Array:
    """Ids as text with the sign that follows them, within a group and at its end."""
    return pa.array([f"{i}{sign}" for size, signs in ((a_size, ",|"), (b_size, ",;")) for sign in signs for i in range(size)],
                    pa.large_string())


def alignment_digest(aligned: DataFrame, pairs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """One row per aligned text: tokens, groups, links, and how common its links are in all texts.

    ``pairs`` comes from ``pair_counts`` and is saved. Its size is bounded by the vocabularies,
    not by the texts. It is sent to the executors in slices of about ``PAIRS`` pairs.
    """
    context = aligned.sparkSession.sparkContext
    slices, parts = -(-pairs.count() // PAIRS) or 1, []
    for number in range(slices):
        rows = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == number).orderBy("pair").toArrow()
        table = context.broadcast(tuple(rows.column(k).to_numpy() for k in ("pair", "n", "best")))

        def run(batches: Iterator[pa.RecordBatch], table=table, first=number == 0) -> Iterator[pa.RecordBatch]:
            encoder, (known, count, best) = pair_encoder(*paths), table.value
            a_size, b_size = len(encoder.a_sizes), len(encoder.b_sizes)
            for piece in token_slices(batches):
                links = Links(piece, encoder.a_sizes, encoder.b_sizes)
                coded = pa.array(links.pairs(b_size)).dictionary_encode()
                wanted, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
                at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
                here = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
                sums = [np.append(0, np.cumsum((np.where(here, x[at], 0) if len(known) else np.zeros(len(at), np.int64))
                                               .astype(np.int64)[codes]))[links.begins] for x in (best, count)]
                groups = np.append(0, np.cumsum(links.both))[links.begins]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("text"), piece.column("id"),
                     *(pa.array(np.diff(x).astype(np.int64)) for x in (links.a_begins, links.b_begins, groups, links.begins, *sums)),
                     pa.array(_group_texts(links, a_size, b_size, _spelt(a_size, b_size)) if first else [""] * piece.num_rows)],
                    ["text", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

        parts.append(aligned.mapInArrow(run, "text long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                             "n_best long, count_sum long, groups_sha256 string"))
    if slices == 1:
        return parts[0].drop("text")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows.groupBy("text").agg(
        *(F.max(k).alias(k) for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.max("groups_sha256").alias("groups_sha256")).drop("text")


def alignment_report(documents: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Align ``documents`` (doc_id, text) and describe every text's groups and links."""
    spark = documents.sparkSession
    with Scratch(spark, "token-alignment") as scratch, arrow_batches(spark, BATCH_ROWS):
        aligned = align_tokens(scratch, documents, paths)
        pairs = scratch.save(pair_counts(aligned, paths), "pairs")
        return alignment_digest(aligned, pairs, paths).checkpoint()


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table.

    The tokenizers lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES)
    return alignment_report(spark.read.parquet(table_path(tables_dir, "documents")), (a_path, b_path))
