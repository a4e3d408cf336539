"""Whole conversations as training text with an exact loss mask.

A conversation becomes one string with control tokens around each turn. Control strings
inside texts are escaped and can be restored. The string is encoded once, with the
character offsets of its tokens, and the sorted spans of the assistant's texts are laid
over the sorted token spans by binary search. Control tokens have ids of their own after
those of the tokenizer, so no token stands partly in a text and partly outside.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
# In the order of their ids, which follow the largest id of the tokenizer file.
START, TEXT, END = CONTROL = ["<|turn|>", "<|text|>", "<|end|>"]

RESULT = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Put a backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of every assistant text, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before."""
    turns = [part.removesuffix(END).split(TEXT, 1) for part in formatted.split(START)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def token_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; both are sorted."""
    begins, ends = [a for a, _ in offsets], [b for _, b in offsets]
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        mask[bisect_right(ends, start):bisect_left(begins, end)] = True
    return mask


@lru_cache(maxsize=1)
def chat_tokenizer(path: str):
    """The tokenizer of a file with the control tokens added."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(CONTROL)
    return tokenizer


def masked_texts(tokenizer, token_ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, decoded from their tokens and without escapes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(tokenizer.decode(token_ids[a:b].tolist(), skip_special_tokens=False))
            for a, b in zip(edges[::2], edges[1::2])]


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: formatted text, token ids and which of them count for the loss.

    Takes conv_id, turn, role and text; rows are ordered by turn, then role and text, so
    repeated rows are repeated turns. Null roles and texts are empty. Only the assistant's
    texts are under the mask. A conversation is rendered as a whole, so one must fit into a
    task's memory. Rows without conv_id form one conversation. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()))
        for conversation, turns in groupby(rows, lambda row: row[0]):
            formatted, spans = render([(role or "", text or "") for _, role, text in turns])
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation], pa.int64()), pa.array([formatted]), pa.array([encoded.ids], pa.list_(pa.int32())),
                 pa.array([token_mask(encoded.offsets, spans)], pa.list_(pa.bool_()))],
                ["conv_id", "formatted", "token_ids", "loss_mask"])

    ordered = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text", "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    return ordered.mapInArrow(run, RESULT)


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations hold, read back from the output of ``format_conversations``.

    Texts under the loss are decoded from the masked tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(masked_texts(tokenizer, np.array(row["token_ids"], int), np.array(row["loss_mask"], bool)))
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                 ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
