"""Token ids of documents as seekable zstandard files.

A file is a row of independent zstandard frames and ends with the seek table of the
zstandard seekable format: the compressed and raw size of every frame and a checksum of
its raw bytes. Raw bytes are the ids as little-endian unsigned 32-bit integers, one
document after the other, and a frame holds whole documents. A skippable frame before the
seek table lists the documents, so a reader finds the frame of a document, decompresses
that one alone and checks it. Ordinary zstandard tools decompress a file to its plain ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudframe.llm.wordarrays import pieces, text_buffer
from fraudframe.session import Scratch, arrow_batches
from fraudframe.sources.ingest import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# A frame is closed once it holds this many ids; a longer document has a frame of its own.
FRAME_IDS = 1 << 16
ENCODE_BYTES = 2 << 20

# Bytes of words and ids that are remembered, what a word takes besides, and words encoded in one call.
KNOWN_BYTES = 48 << 20
WORD_BYTES = 200
LINES = 2000

# Texts that Spark hands to Python at once.
BATCH_ROWS = 300

# Words of these characters are split as the tokenizer splits them, and each piece is encoded
# by its model alone. That is much faster than a call of the whole tokenizer.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIMPLE = re.compile(f" ?[!-;=-~{_LETTERS}]+")
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^ 0-9{_LETTERS}]+")

# Numbers that mark skippable frames and the seek table in the zstandard formats.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

# Stands for a missing document id in the file's index.
_NO_ID = np.iinfo(np.int64).min


# --- encoding -----------------------------------------------------------------------------

def word_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which texts can be cut without changing their byte-level tokens.

    Such a tokenizer takes a single space together with the word after it, and a single
    line feed by itself. Cuts are therefore safe before such a space and on both sides of
    such a line feed, if it stands between two characters that are surely not white space:
    ASCII letters and signs, or two-byte characters from U+00C0 on.
    """
    graphic = (data > 32) & (data < 127)
    safe_before = graphic.copy()
    safe_before[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    safe_after = graphic | ((data >= 0xC3) & (data < 0xE0))
    single = np.zeros(len(data), bool)
    single[1:-1] = safe_before[:-2] & safe_after[2:]
    line_feed = single & (data == 10)
    cut = single & (data == 32) | line_feed
    cut[1:] |= line_feed[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data)).astype(np.int64)


class WordEncoder:
    """Token ids of Arrow text columns; a word that was met before is not encoded again.

    New words of common characters are encoded piece by piece. Others are encoded together,
    one to a line, since a call for each costs far more than its tokens. A word that holds a
    line feed, or white space at a border, is encoded on its own.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.line_feed = self._ids("\n")[0]
        # The byte-level spelling of the characters of simple words: bytes up to U+00FF that are
        # not printable are written from U+0100 on.
        other = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
        spelt = [chr(256 + other.index(b)) if b in other else chr(b) for b in range(256)]
        self.spelling = {c: "".join(spelt[b] for b in chr(c).encode()) for c in range(32, 256)}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _simple(self, word: str) -> bytes:
        pieces = _PIECES.findall(word)
        if len(pieces) == 1:
            return np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))], "<u4").tobytes()
        found = []
        for piece in pieces:
            if piece not in self.known:
                self._remember(piece, self._simple(piece))
            found.append(self.known[piece])
        return b"".join(found)

    def _remember(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.held += len(word) + len(ids) + WORD_BYTES

    def learn(self, words: list[str]) -> None:
        """Make sure that all these words are known; others may be forgotten."""
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        plain, odd = [], []
        for word in words:
            if word in self.known:
                continue
            if _SIMPLE.fullmatch(word):
                self._remember(word, self._simple(word))
                continue
            body = word[1:] if word[0] == " " else word
            alone = not body or "\n" in word or body[0].isspace() or body[-1].isspace()
            (odd if alone else plain).append(word)
        for word, found in zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
            self._remember(word, np.array(found.ids, "<u4").tobytes())
        for k in range(0, len(plain), LINES):
            lines = plain[k:k + LINES]
            ids = self._ids("\n".join(lines))
            borders = np.append(np.flatnonzero(ids == self.line_feed), len(ids))
            raw, start = ids.tobytes(), 0
            for word, end in zip(lines, borders.tolist(), strict=True):
                self._remember(word, raw[4 * start:4 * end])
                start = end + 1

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and where each text's begin (and the last's end)."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        borders = word_borders(data, offsets)
        parts = pa.Array.from_buffers(pa.large_string(), len(borders) - 1,
                                      [None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(data))])
        coded = parts.dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn(words)
        found = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - counts), counts)
        return np.frombuffer(b"".join(found), "<u4")[at], np.append(0, ends)[np.searchsorted(borders, offsets)]


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python process; tasks that follow one another share its words."""
    return WordEncoder(tokenizer_path)


# --- the file format ----------------------------------------------------------------------

def write_file(sink, documents: Iterable[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write (id, token ids) in the given order; returns the numbers of documents and ids."""
    compressor = zstandard.ZstdCompressor(level=3)
    table, ids, counts, frame, held = [], [], [], [], 0

    def close() -> None:
        nonlocal frame, held
        raw = b"".join(frame)
        packed = compressor.compress(raw)
        sink.write(packed)
        table.append(struct.pack("<III", len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        frame, held = [], 0

    for document, tokens in documents:
        if held and held + len(tokens) > FRAME_IDS:
            close()
        frame.append(tokens.astype("<u4").tobytes())
        held += len(tokens)
        ids.append(_NO_ID if document is None else document)
        counts.append(len(tokens))
    if frame:
        close()
    index = compressor.compress(np.array([ids, counts], "<i8").tobytes())
    sink.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
    body = b"".join(table) + struct.pack("<IBI", len(table), 0x80, _FOOTER_MAGIC)
    sink.write(struct.pack("<II", _TABLE_MAGIC, len(body)) + body)
    return len(ids), sum(counts)


class TokenFile:
    """Random access to the documents of one file (anything with ``seek`` and ``read``)."""

    def __init__(self, source, size: int):
        self.source = source
        frames, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _FOOTER_MAGIC or flags != 0x80:
            raise ValueError("not a token file: it has no seek table with checksums")
        start = size - 9 - 12 * frames
        self.table = np.frombuffer(self._at(start, 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.append(0, np.cumsum(self.table[:, 0]))
        length = start - 8 - int(self.starts[-1]) - 8
        index = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[-1]) + 8, length))
        self.ids, self.counts = np.frombuffer(index, "<i8").reshape(2, -1)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.frame_ids = np.append(0, np.cumsum(self.table[:, 1] // 4))
        self._frame: tuple[int, np.ndarray] | None = None

    def _at(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def frame(self, k: int) -> np.ndarray:
        """The ids of frame ``k``; raises ``ValueError`` if they don't match their checksum."""
        if self._frame is None or self._frame[0] != k:
            packed, size, checksum = map(int, self.table[k])
            raw = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[k]), packed), max_output_size=size)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {k} is damaged")
            self._frame = k, np.frombuffer(raw, "<u4")
        return self._frame[1]

    def tokens(self, position: int) -> np.ndarray:
        """The token ids of the document at this position of the file."""
        first, count = int(self.firsts[position]), int(self.counts[position])
        if not count:
            return np.zeros(0, "<u4")
        k = int(np.searchsorted(self.frame_ids, first, "right")) - 1
        return self.frame(k)[first - self.frame_ids[k]:][:count]

    def find(self, document: int) -> list[int]:
        """Positions of a document; ids ascend, so this is a binary search."""
        return list(range(*np.searchsorted(self.ids, [document, document + 1])))


# --- jobs ---------------------------------------------------------------------------------

def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write all documents in ascending order of id; returns a row per file when run.

    Files are numbered in the order of their ids (part-00000.tokens, ...). A null or empty
    text has only the end id. Rows without an id come first; rows that repeat an id are all
    written. ``folder`` must be open to all executors. A file appears under its name only
    when complete, so a repeated task leaves no damaged or double file. Other columns are
    not written.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for piece in pieces(batches, "text", ENCODE_BYTES):
                tokens, begins = encode(piece.column("text"))
                for i, document in enumerate(piece.column("id").to_pylist()):
                    yield document, np.append(tokens[begins[i]:begins[i + 1]], np.uint32(end_id))

        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/part-{task.partitionId():05d}.tokens"
        unfinished = f"{path}/_{task.partitionId():05d}-{task.taskAttemptId()}"
        with store.open_output_stream(unfinished) as sink:
            n_documents, n_ids = write_file(sink, encoded())
        store.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([task.partitionId()], pa.int32()),
                                          "documents": [n_documents], "ids": [n_ids]})

    ordered = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    return ordered.mapInArrow(write, "file string, part int, documents long, ids long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(part, id, first, ids) of every document in the files that ``write_token_files`` listed."""
    return files.select("file", "part").mapInArrow(_reader(folder), "part int, id long, first long, ids array<int>")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in batches:
            for name, part in zip(batch.column("file").to_pylist(), batch.column("part").to_pylist()):
                with store.open_input_file(name) as source:
                    file = TokenFile(source, source.size())
                    for k in range(0, len(file.ids), 256):
                        positions = range(k, min(k + 256, len(file.ids)))
                        tokens = [file.tokens(p) for p in positions]
                        borders = np.append(0, np.cumsum([len(t) for t in tokens])).astype(np.int32)
                        ids = file.ids[k:k + 256]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids), part, np.int32)), pa.array(ids, mask=ids == _NO_ID),
                             pa.array(file.firsts[k:k + 256]),
                             pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate(tokens).view("<i4")))],
                            ["part", "id", "first", "ids"])

    return read


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        borders, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        checks = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(borders, borders[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), batch.column("id"), batch.column("first"), pa.array(np.diff(borders).astype(np.int64)),
             pa.array(checks, pa.int64())], ["part", "id", "first", "n_tokens", "ids_crc32"])


def token_file_digest(documents: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Write ``documents`` as token files, read them back and describe what they hold.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32. The
    files stay in ``folder``; without one they are deleted once they have been read.
    """
    spark = documents.sparkSession
    with Scratch(spark, "token-files") as scratch, arrow_batches(spark, BATCH_ROWS):
        folder = folder or f"{scratch.path}/files"
        files = scratch.save(write_token_files(documents, folder, tokenizer_path), "list")
        before = files.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
        # A number keeps adaptive execution from reading all the files in one task.
        read = _reader(folder)
        found = files.select("file", "part").repartition(max(1, files.count()), "part").mapInArrow(
            lambda batches: _checksums(read(batches)), "part int, id long, first long, n_tokens long, ids_crc32 long")
        return (found.join(before, "part")
                .select(F.col("id").alias("doc_id"), (F.col("before") + F.col("first")).alias("start"),
                        "n_tokens", "ids_crc32").checkpoint())


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, described from the files themselves.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_file_digest(spark.read.parquet(table_path(tables_dir, "documents")), path)
