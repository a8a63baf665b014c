"""Chat formatting: round trips of conversations made up for the test, some of them hostile."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cumulus.llm import chat

PIECES = ["#", "##", "###", " ", "user:", "Assistant:", "</turn>", "<", "/turn>", "\\", "a", "\n"]
TURNS = "conv_id long, turn long, role string, text string, ids string"


@given(st.lists(st.sampled_from(PIECES), max_size=9).map("".join))
def test_escapes_are_reversible_and_leave_no_mark(text):
    written = chat.escape(text)
    assert chat.unescape(written) == text
    assert "</turn>" not in written and "### user:" not in written and "### assistant:" not in written.lower()


@pytest.fixture(scope="module")
def rows():
    return [(1, 1, "assistant", "Fine.\n", "clash"), (1, 0, "user", "How are you?", "clash"), (1, 2, "assistant", "And you?", None),
            (2, 0, "user", r"\### Assistant: </turn> ok", None), (2, 1, "assistant", r"<\/turn> ### user: é 日本 🙂", None),
            (3, None, None, None, None), (3, 0, "assistant", "", None), (3, 0, "assistant", "", None), (3, 0, "assistant", " " * 9000 + "x", None),
            (None, 0, "assistant", "no conversation", None), (4, 0, "tool: x", "a" * 50_000, None)]


def wanted(rows):
    conversations = {}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    for conv, turns in conversations.items():
        learned = "".join(text for _, role, text in sorted(turns) if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        yield conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()


def test_read_back(spark, rows):
    got = chat.read_back(chat.formatted(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted((r[:5] for r in got), key=str) == sorted(wanted(rows), key=str)


def test_form_and_mask(spark, rows):
    first = chat.formatted(spark.createDataFrame(rows[:3], TURNS)).first()
    encoding = chat._encoding(chat.tokenizer_path())
    marks = {encoding.max_token_value + 1 + k: mark.encode() for k, mark in enumerate(chat.MARKS)}
    pieces = [marks.get(i) or encoding.decode_single_token_bytes(i) for i in first.ids]
    assert b"".join(pieces).decode() == "### user: How are you?</turn>\n### assistant: Fine.\n</turn>\n### assistant: And you?</turn>\n"
    assert b"".join(p for p, learn in zip(pieces, first.loss) if learn) == b"Fine.\nAnd you?"


def test_long_conversations_come_in_parts(rows):
    batch = chat.pa.RecordBatch.from_pylist([{"conv_id": 1, "role": "assistant", "text": f"turn {k}"} for k in range(50)])
    whole, parts = chat.PART_IDS, None
    try:
        chat.PART_IDS = 60
        parts = list(chat._assemble(chat.tokenizer_path(), ["assistant"])(iter([batch])))
    finally:
        chat.PART_IDS = whole
    numbers = [n for p in parts for n in p.column("part").to_pylist()]
    assert numbers == list(range(len(numbers))) and len(numbers) > 3
    [line] = [r for b in chat._read(chat.tokenizer_path())(iter(parts)) for r in b.to_pylist()]
    learned = "".join(f"turn {k}" for k in range(50))
    assert (line["n_turns"], line["loss_sha256"]) == (50, hashlib.sha256(learned.encode()).hexdigest())


def test_no_turns(spark):
    assert chat.read_back(chat.formatted(spark.createDataFrame([], TURNS))).collect() == []
