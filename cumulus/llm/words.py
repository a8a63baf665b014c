"""Vectorised text scanning inside tasks: Arrow string columns as byte arrays, split into
words and hashed without making a Python object per document or word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2 << 20


def word_bytes() -> np.ndarray:
    """Byte table: digits, letters (A-Z lower-cased) and every byte of a non-ASCII character
    map to themselves, all other bytes to 0, which separates words."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


def token_bytes() -> np.ndarray:
    """Byte table that only separates at ASCII white space and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[[0, 0x20, *range(0x09, 0x0E)]] = 0
    return table


def text_slices(column, limit: int = SLICE_BYTES, rows: int = 1 << 14) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes and at most
    ``rows`` rows.

    Yields (first row, end row, bytes, offsets of the rows in them). A row larger than the
    limit comes alone; null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    at = np.frombuffer(where, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
        end = min(n, first + rows, max(end, first + 1))
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * ODD
    return h ^ (h >> np.uint64(29))


def spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
    """Words of every row: (mapped bytes, starts, lengths, index of each row's first word)."""
    mapped = table[data]
    inside = mapped != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return mapped, starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets)


def hash_spans(mapped: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each span, eight bytes at a time."""
    padded = np.concatenate([mapped, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(mapped) + 1,), "<u8", padded, strides=(1,))
    keep = np.append(np.uint64(0), np.uint64(2**64 - 1) >> (np.uint64(64) - np.arange(1, 9, dtype=np.uint64) * np.uint64(8)))
    h = mix(lengths.astype(np.uint64) ^ (eight[starts] & keep[np.minimum(lengths, 8)]) * ODD)
    live = np.flatnonzero(lengths > 8)
    done = 8
    while len(live):
        left = np.minimum(lengths[live] - done, 8)
        h[live] = mix(h[live] ^ (eight[starts[live] + done] & keep[left]))
        done += 8
        live = live[lengths[live] > done]
    return h


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
    """(hash of every word, index of each row's first word)."""
    mapped, starts, lengths, first = spans(data, offsets, table)
    return hash_spans(mapped, starts, lengths), first


def windows(words: np.ndarray, first: np.ndarray, size: int):
    """Hash of every run of ``size`` consecutive words that stays inside one row; a row of
    fewer words, but not none, is one run. Returns (hashes, row of each hash)."""
    n = np.diff(first)
    runs = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    row = np.repeat(np.arange(len(n)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first[:-1], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    last = np.repeat(first[1:], runs)
    h = np.zeros(len(row), np.uint64)
    for k in range(size):
        h = mix(h + np.where(at + k < last, padded[at + k], np.uint64(0)))
    return h, row


def per_row(function, values: np.ndarray, first: np.ndarray, empty):
    """``function.reduceat`` over each row's values; ``empty`` for rows without any."""
    out = np.full(len(first) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(first) > 0)
    if len(full):
        out[full] = function.reduceat(values, first[full])
    return out
