"""Token counts by finite-state transducers compiled from a tokenizer file.

Two deterministic transducers stand for a byte-pair tokenizer with word ends. The first
splits normalized text into pieces. It has six states, so a chunk of text is a map from each
state to the one it leads to. All chunks are run at once, their maps are composed by a
parallel prefix scan, and the state before every chunk follows, however long a text goes
without white space. The second reads the bytes of a piece, and each of its transitions
carries the number of tokens that it adds. Its states are built when a text first needs
them. Tokens themselves are never formed.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.wordarrays import pieces
from fraudframe.sources.ingest import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
LIMIT = 2048

# The splitting that the first transducer stands for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters of text in a chunk; transducer states and pieces that are remembered at most.
CHUNK = 128
MOST_STATES = 250_000
MOST_PIECES = 250_000
LONG_PIECE = 256

# Kinds of characters. RV stands for r and v, STMD for s, t, m and d.
SPACE, LETTER, NUMBER, SIGN, QUOTE, STMD, RV, E, L = range(9)
UNKNOWN = 255
_KINDS = 9

# States: before a new piece, in a word, in a row of signs, after a quote that began a piece,
# after such a quote and r or v, and after such a quote and l.
NEW, WORD, SIGNS, QUOTED, QUOTED_RV, QUOTED_L = range(6)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """(next state, output) by state and kind; output 1: a piece starts here, 2: one character before."""
    step, out = np.zeros((6, _KINDS), np.intp), np.zeros((6, _KINDS), np.uint8)
    fresh = {SPACE: (NEW, 0), NUMBER: (NEW, 1), SIGN: (SIGNS, 1), QUOTE: (QUOTED, 1)}
    for kind in range(_KINDS):
        begin = fresh.get(kind, (WORD, 1))
        step[NEW, kind], out[NEW, kind] = begin
        step[WORD, kind], out[WORD, kind] = begin if kind in fresh else (WORD, 0)
        step[SIGNS, kind], out[SIGNS, kind] = (SIGNS, 0) if kind in (SIGN, QUOTE) else begin
        step[QUOTED, kind], out[QUOTED, kind] = (SIGNS, 0) if kind in (SIGN, QUOTE) else begin
        # The letter after the quote begins a word of its own unless the ending is complete.
        for state in (QUOTED_RV, QUOTED_L):
            step[state, kind], out[state, kind] = step[WORD, kind], out[WORD, kind] | 2
    step[QUOTED, [STMD, RV, L]], out[QUOTED, [STMD, RV, L]] = (NEW, QUOTED_RV, QUOTED_L), 0
    step[QUOTED_RV, E], out[QUOTED_RV, E] = NEW, 0
    step[QUOTED_L, L], out[QUOTED_L, L] = NEW, 0
    return (step * _KINDS).ravel(), out.ravel()


_STEP, _OUT = _splitter()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces start in a row of character kinds that ends with a space."""
    grid = np.full(-(-len(kinds) // CHUNK) * CHUNK, SPACE, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(-1, CHUNK).T)
    # States are held as offsets into the tables.
    maps = np.repeat(np.arange(6, dtype=np.intp)[:, None] * _KINDS, grid.shape[1], axis=1)
    for row in grid:
        maps = _STEP[maps + row]
    reach = 1
    while reach < maps.shape[1]:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach] // _KINDS, axis=0)
        reach *= 2
    state = np.append(NEW, maps[NEW, :-1])
    out = np.empty_like(grid)
    for k, row in enumerate(grid):
        at = state + row
        out[k], state = _OUT[at], _STEP[at]
    out = out.T.ravel()[:len(kinds)]
    starts = (out & 1).astype(bool)
    starts[:-1] |= out[1:] > 1
    return starts


class PieceCounter:
    """A transducer that counts the tokens of a piece while it reads the piece's bytes.

    The last byte of a piece is a symbol of its own, as its tokens are. The token that ends a
    prefix is the one whose border with the prefix before it no merge would cross. A state
    therefore lists the starts from which a longer token may still come: how far the bytes
    since then lead into the tokens' tree, the token before the start, and how many tokens
    fewer there were.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        from tokenizers import pre_tokenizers

        self.left, self.right, self.made, self.rank = {}, {}, {}, {}
        self.tree: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        symbols: dict[str, tuple[int, ...]] = {}
        printed = [c for c in pre_tokenizers.ByteLevel.alphabet() if c in vocabulary]
        for character in printed:
            byte = _byte_of(character)
            for text, symbol in ((character, byte), (character + suffix, byte + 256)):
                symbols[text] = (symbol,)
                self.made[vocabulary[text]] = -1
                self._add((symbol,), vocabulary[text])
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            symbols[a + b] = symbols[a] + symbols[b]
            token, left, right = vocabulary[a + b], vocabulary[a], vocabulary[b]
            self._add(symbols[a + b], token)
            self.made[token], self.left[token], self.right[token] = rank, left, right
            self.rank[left, right] = rank
        self._forget()

    def _add(self, symbols: tuple[int, ...], token: int) -> None:
        node = 0
        for symbol in symbols:
            if symbol not in self.tree[node]:
                self.tree[node][symbol] = len(self.tree)
                self.tree.append({})
                self.token.append(None)
            node = self.tree[node][symbol]
        self.token[node] = token

    def _forget(self) -> None:
        first = ((0, None, 0),)
        self.states, self.numbers, self.steps = [first], {first: 0}, {}

    def _merged_across(self, a: int, b: int) -> bool:
        """Whether the bytes of two tokens, read together, would be merged across their border.

        Undoes the merges that made the two tokens, latest first: a pair that touches at the
        border would have been merged if its turn came before the merge just undone.
        """
        made, rank = self.made, self.rank
        if (a, b) in rank:
            return True
        while made[a] >= 0 or made[b] >= 0:
            if made[a] > made[b]:
                turn, a = made[a], self.right[a]
            else:  # equal pairs are merged from the left, so the one across the border comes first
                turn, b = made[b] + 1, self.left[b]
            if rank.get((a, b), turn) < turn:
                return True
        return False

    def _build(self, state: int, symbol: int) -> tuple[int, int]:
        going, added, last = [], 0, None
        for node, before, fewer in self.states[state]:
            node = self.tree[node].get(symbol)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token is not None and (before is None or not self._merged_across(before, token)):
                last, added = token, fewer + 1
            if self.tree[node]:
                going.append((node, before, fewer))
        new = (*((node, before, fewer - added) for node, before, fewer in going), (0, last, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        self.steps[state << 9 | symbol] = step = self.numbers[new], added
        return step

    def __call__(self, piece: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self._forget()
        state, total, steps = 0, 0, self.steps
        for byte in piece[:-1]:
            state, added = steps.get(state << 9 | byte) or self._build(state, byte)
            total += added
        end = piece[-1] + 256
        return total + (steps.get(state << 9 | end) or self._build(state, end))[1]


def _byte_of(character: str) -> int:
    """The byte that a byte-level vocabulary writes as this character: printable ones as they
    are, the others in order from U+0100 on."""
    code = ord(character)
    if code < 256:
        return code
    return [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)][code - 256]


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a file would return them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if split != PATTERN or parts["model"]["type"] != "BPE" or not parts["model"]["end_of_word_suffix"]:
            raise ValueError(f"{path} does not split words as this counter does")
        self.specials = [t["content"] for t in parts["added_tokens"]]
        self.tokenizer = Tokenizer.from_file(path)
        self.count_piece = PieceCounter(parts["model"]["vocab"], parts["model"]["merges"], parts["model"]["end_of_word_suffix"])
        self.known: dict[bytes, int] = {}
        self.kind = np.full(0x110000, UNKNOWN, np.uint8)
        # The normalized form of a character; 0 where neighbours may change it.
        self.plain = np.full(0x110000, -1, np.int32)

    def _learn_plain(self, codes: np.ndarray) -> None:
        for code in np.unique(codes).tolist():
            text = chr(code)
            joins = unicodedata.category(text)[0] == "M" or unicodedata.category(text) == "Cn" or 0x1100 <= code < 0x1200
            form = self.tokenizer.normalizer.normalize_str(text)
            self.plain[code] = 0 if joins or len(form) != 1 else ord(form)

    def _learn_kind(self, codes: np.ndarray) -> None:
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        named = {"'": QUOTE, "e": E, "l": L} | dict.fromkeys("stmd", STMD) | dict.fromkeys("rv", RV)
        for code in np.unique(codes).tolist():
            text = chr(code)
            self.kind[code] = (named[text] if text in named else SPACE if not split(text) else NUMBER if len(split(text * 2)) == 2
                               else LETTER if len(split("a" + text)) == 1 else SIGN)

    def _count_normalized(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Counts of texts that end, each with a space, at ``ends`` of a row of code points."""
        kinds = self.kind[codes]
        if (kinds == UNKNOWN).any():
            self._learn_kind(codes[kinds == UNKNOWN])
            kinds = self.kind[codes]
        starts, inside = piece_starts(kinds), kinds != SPACE
        compact = np.ascontiguousarray(codes[inside].astype("<u4"))
        borders = 4 * np.append(np.flatnonzero(starts[inside]), len(compact)).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1,
                                      [None, pa.py_buffer(borders), pa.py_buffer(compact)]).dictionary_encode()
        known, counts = self.known, []
        for piece in coded.dictionary.to_pylist():
            count = known.get(piece)
            if count is None:
                count = self.count_piece(piece.decode("utf-32-le").encode())
                if len(piece) <= LONG_PIECE:
                    if len(known) >= MOST_PIECES:
                        known.clear()
                    known[piece] = count
            counts.append(count)
        total = np.append(0, np.cumsum(np.array(counts, np.int64)[coded.indices.to_numpy()])) if counts else np.zeros(1, np.int64)
        return np.diff(total[np.searchsorted(np.flatnonzero(starts), ends)], prepend=0)

    def __call__(self, texts: list[str]) -> np.ndarray:
        result = np.zeros(len(texts), np.int64)
        if not texts:
            return result
        texts = list(texts)
        for i, text in enumerate(texts):
            for special in self.specials:
                if special in text:
                    result[i] += text.count(special)
                    text = texts[i] = text.replace(special, "\n")
        codes, ends = _code_points(texts)
        plain = self.plain[codes]
        if (plain < 0).any():
            self._learn_plain(codes[plain < 0])
            plain = self.plain[codes]
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(plain == 0), "right"))
        if len(odd):
            normalize = self.tokenizer.normalizer.normalize_str
            result[odd] += self._count_normalized(*_code_points([normalize(texts[i]) for i in odd.tolist()]))
            for i in odd.tolist():
                texts[i] = ""
            codes, ends = _code_points(texts)
            plain = self.plain[codes]
        return result + self._count_normalized(plain, ends)


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line feed, and where each ends."""
    joined = "\n".join(texts) + "\n"
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int32), np.cumsum([len(t) + 1 for t in texts])


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of this Python process; tasks that follow one another share its states."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more tokens than ``limit``.

    Counts are those of the tokenizers library without begin and end tokens; special strings
    inside a text are one token each. Null and empty texts have none. Rows that repeat an id
    are counted each on its own. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_path)
        for piece in pieces(batches, "text"):
            texts = piece.column("text").fill_null("")
            tokens = count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), path)
