"""Conversations as token ids for training, with a mask of what to learn.

Roles and texts are encoded apart from each other, and ids that no text can produce are put between them, so a
text never forms a turn and a token never reaches over an edge. Read as text, a conversation is::

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>

Where a text itself holds such a mark, a backslash goes after the mark's first character
(``<\\/turn>``), one more if there are any already; reading back takes it out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("### ", ": ", "</turn>\n")  # before the role, after it, after the text
MARK_REST = r"(?=## (?:system|user|assistant):|/turn>)"
MARKED = re.compile(r"([#<]\\*)" + MARK_REST, re.IGNORECASE)
ESCAPED = re.compile(r"([#<]\\*)\\" + MARK_REST, re.IGNORECASE)
LONG_BLANK = re.compile(r"\s{4096}")
PART_IDS = 1 << 22
FORMATTED = "conv_id long, part int, ids array<int>, loss array<tinyint>"


def escape(text: str) -> str:
    """``text`` without anything that reads as a mark."""
    return MARKED.sub(r"\1\\", text) if "#" in text or "<" in text else text


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return ESCAPED.sub(r"\1", text) if "\\" in text else text


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text``; blanks are cut after 4,096 in a row, which the splitter can't take at once."""
    edges = [0, *(found.end() for found in LONG_BLANK.finditer(text)), len(text)]
    return np.concatenate([np.array(encoding.encode_ordinary(text[a:b]), np.int32) for a, b in zip(edges, edges[1:])])


def _part(segments: list[np.ndarray], learn: list[bool], first_mark: int) -> tuple[np.ndarray, np.ndarray]:
    """One array of ids from the segments (role and text by turns), and where they are to be learned."""
    marks = np.arange(first_mark, first_mark + 3, dtype=np.int32)[:, None]
    ids = np.concatenate([x for role, text in zip(segments[::2], segments[1::2]) for x in (marks[0], role, marks[1], text, marks[2])])
    sizes = np.array([len(x) for x in segments]).reshape(-1, 2)
    ends = np.cumsum(sizes.sum(1) + 3) - 1
    edge = np.zeros(len(ids) + 1, np.int8)
    learn = np.array(learn) & (sizes[:, 1] > 0)
    edge[(ends - sizes[:, 1])[learn]] = 1
    edge[ends[learn]] = -1
    return ids, np.cumsum(edge[:-1], dtype=np.int8)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    ids, loss = ([row[k] for row in found] for k in (2, 3))
    at = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([row[0] for row in found], pa.int64()), pa.array([row[1] for row in found], pa.int32()),
        pa.ListArray.from_arrays(at, pa.array(np.concatenate(ids))), pa.ListArray.from_arrays(at, pa.array(np.concatenate(loss)))],
        ["conv_id", "part", "ids", "loss"])


def _assemble(path: str, learned: Sequence[str]):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        first_mark = encoding.max_token_value + 1
        now, part, segments, learn, held, found, waiting = None, 0, [], [], 0, [], 0

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if segments and (conv != now or held > PART_IDS):
                    found.append((now, part, *_part(segments, learn, first_mark)))
                    part, waiting = part + 1, waiting + held
                    segments, learn, held = [], [], 0
                    if waiting > PART_IDS:
                        yield _rows(found)
                        found, waiting = [], 0
                if conv != now:
                    now, part = conv, 0
                segments += [_encode(encoding, escape(role)), _encode(encoding, escape(text))]
                learn.append(role in learned)
                held += len(segments[-2]) + len(segments[-1]) + 3
        if segments:
            found.append((now, part, *_part(segments, learn, first_mark)))
        if found:
            yield _rows(found)

    return assemble


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def formatted(turns: DataFrame, learned: Sequence[str] = ("assistant",), tokenizer: str | None = None) -> DataFrame:
    """(``conv_id``, ``part``, ``ids``, ``loss``): each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as
    token ids, with 1 in ``loss`` where they are the text of a ``learned`` role.

    ``tokenizer`` is a file of token ranks that every executor can open; the three marks take the next ids after it.
    Turns come by ``turn`` (null first), equal ones by role and text; repeated rows are turns of their own.
    Null texts and roles count as empty, and turns without ``conv_id`` form one conversation. A conversation is
    one row, but begins a new ``part`` after every 4 million ids. Other columns are not returned.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.drop("turn").mapInArrow(_assemble(tokenizer_path(tokenizer), tuple(learned)), FORMATTED)


class _Reader:
    """What the parts of one conversation hold, added up."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding, self.mark = encoding, encoding.max_token_value + 1
        self.turns = self.loss_chars = self.chars = 0
        self.whole, self.learned = hashlib.sha256(), hashlib.sha256()

    def text(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()

    def add(self, ids: np.ndarray, loss: np.ndarray) -> None:
        marks = np.flatnonzero(ids >= self.mark)
        for begin, middle, end in marks.reshape(-1, 3):
            role, text = self.text(ids[begin + 1:middle]), self.text(ids[middle + 1:end])
            self.whole.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.chars += len(role) + len(text) + sum(map(len, MARKS))
            self.turns += 1
        edges = np.flatnonzero(np.diff(loss, prepend=0, append=0))
        for begin, end in edges.reshape(-1, 2):
            text = unescape(self.text(ids[begin:end]))
            self.learned.update(text.encode())
            self.loss_chars += len(text)

    def line(self) -> tuple:
        return self.turns, self.whole.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _lines(found: list[tuple]) -> pa.RecordBatch:
    fields = [column.split() for column in DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.string() if kind == "string" else pa.int64())
                                       for k, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _read(path: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, reader = None, None
        for batch in batches:
            found = []
            ids, loss = batch.column("ids"), batch.column("loss")
            for k, (conv, part) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("part").to_pylist())):
                if part == 0:
                    if reader:
                        found.append((now, *reader.line()))
                    now, reader = conv, _Reader(_encoding(path))
                reader.add(ids[k].values.to_numpy(), loss[k].values.to_numpy())
            yield _lines(found)
        if reader:
            yield _lines([(now, *reader.line())])

    return read


def read_back(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One line for each conversation of :func:`formatted`, taken from its ids and mask alone: the number of turns, a
    digest of all roles and texts, length and digest of what is to be learned, and the length as marked text.

    Takes the rows as :func:`formatted` returns them, the parts of a conversation one after the other.
    """
    return conversations.mapInArrow(_read(tokenizer_path(tokenizer)), DIGESTS)
