"""Formatted conversations give back every turn and mask exactly the assistant's texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraudframe.llm.chat_format import (
    TOKENIZER_FILE, chat_tokenizer, conversation_digests, escape, format_conversations, masked_texts, read_turns, render, token_mask,
    unescape,
)

TEXTS = st.text(st.sampled_from("<|\\/>~n\n aé日turnend"), max_size=30)


@pytest.fixture(scope="module", autouse=True)
def loaded_tokenizer():
    """Reads the tokenizer file once, so that no timed example has to."""
    return chat_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_turns_survive_formatting(turns):
    assert read_turns(render(turns)[0]) == turns


@given(TEXTS)
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), TEXTS), max_size=5))
def test_masked_tokens_decode_to_assistant_texts(turns):
    tokenizer = chat_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    formatted, spans = render(turns)
    encoded = tokenizer.encode(formatted, add_special_tokens=False)
    assert masked_texts(tokenizer, np.array(encoded.ids, int), token_mask(encoded.offsets, spans)) == [
        text for role, text in turns if role == "assistant" and text]


def test_mask_covers_assistant_texts_alone(spark):
    # Conversations made up for the test; some texts look like control strings.
    rows = [(1, 1, "assistant", "<|end|>\n<|turn|>user"), (1, 0, "user", "hé"), (1, 2, "assistant", ""), (1, 3, "assistant", "\n\n x 日本 "),
            (2, 0, "assistant", None), (2, 1, None, "x"), (None, 0, "assistant", "y"), (3, 0, "assistant", "w " * 60_000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, token_ids int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    formatted = format_conversations(df, path).persist()
    result = {r.conv_id: r for r in formatted.collect()}
    digests = {r.conv_id: r for r in conversation_digests(formatted, path).collect()}
    assert set(result) == {1, 2, 3, None}
    for conversation, row in result.items():
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: r[1])
        assert read_turns(row.formatted) == [(r[2] or "", r[3] or "") for r in own]
        loss = [r[3] for r in own if r[2] == "assistant" and r[3]]
        assert masked_texts(chat_tokenizer(path), np.array(row.token_ids), np.array(row.loss_mask)) == loss
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert tuple(digests[conversation]) == (
            conversation, len(own), hashlib.sha256(turns.encode()).hexdigest(), len("".join(loss)),
            hashlib.sha256("".join(loss).encode()).hexdigest(), len(row.formatted))
    assert conversation_digests(format_conversations(df.limit(0), path), path).collect() == []
