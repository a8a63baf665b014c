"""Stretches of a text that repeat one passage over and over, and the text with one copy of each.

A stretch with period q holds two neighbouring multiples of q, so only places q, 2q, 3q, ... are
compared with the place one period on; a grammar of the words tells how far they agree to both
sides, which gives the whole stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.recompression import agreement, grammar
from cumulus.llm.words import hash_spans, spans, text_slices

LEAST = 12
RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _table() -> np.ndarray:
    """Byte table: ASCII white space separates words, every other byte belongs to one."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0x20  # a zero byte is part of a word; no word holds a blank
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def _candidates(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray, least: int):
    """Pairs of equal words one period apart, (place, period), on the grid of each period.

    Texts stand by falling size, so those with room for a period are the first ones. A stretch of
    ``least`` words also holds a multiple of ``least`` - q words, which thins out short periods.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        room = np.searchsorted(-sizes, -max(least, 2 * period), side="right")
        if not room:
            break
        step = max(period, least - period)
        found = np.flatnonzero(words[:ends[room - 1] - period:step] == words[period:ends[room - 1]:step])
        if len(found):
            places.append(found * step)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST):
    """Runs of the texts whose words (numbers) are ``words[first[k]:first[k + 1]]``.

    Returns (text, start in ``words``, length, smallest period), by start, then period.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[:np.searchsorted(-sizes[order], -least, side="right")]
    sizes = sizes[order]
    begins = 1 + np.cumsum(sizes + 1) - (sizes + 1)
    shift = np.repeat(first[order] - begins, sizes)
    inside = np.arange(len(shift)) + 1 + np.repeat(np.arange(len(order)), sizes)
    line = np.arange(sizes.sum() + len(order) + 1) + int(words.max(initial=0)) + 1  # a symbol of its own between texts
    line[inside] = words[inside + shift]
    place, period = _candidates(line, begins + sizes, sizes, least)
    if not len(place):
        return tuple(np.zeros((4, 0), np.int64))
    levels, last = grammar(np.unique(line, return_inverse=True)[1], len(order) + 8)
    before = agreement(levels, last, place - 1, place + period - 1, back=True)
    start, end = place - before, place + period + agreement(levels, last, place, place + period)
    good = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[good], end[good], period[good]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    row = np.searchsorted(begins, start, side="right") - 1
    place = start - begins[row] + first[order[row]]
    by = np.lexsort((period, place))
    return order[row][by], place[by], (end - start)[by], period[by]


def _joined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of every text with one blank between them."""
    counts = np.concatenate([[0], np.cumsum(keep)])[first]
    starts, lengths = starts[keep], lengths[keep]
    blank = np.ones(len(starts), np.int64)
    blank[counts[:-1][np.diff(counts) > 0]] = 0
    sizes = lengths + blank
    at = np.concatenate([[0], np.cumsum(sizes)])
    text = data[np.arange(at[-1]) + np.repeat(starts - blank - at[:-1], sizes)]
    text[at[:-1][blank == 1]] = 0x20
    return pa.LargeStringArray.from_buffers(len(counts) - 1, pa.py_buffer(at[counts].astype(np.int64)), pa.py_buffer(text))


def _scan(least: int):
    table = _table()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                mapped, starts, lengths, first = spans(data, offsets, table)
                words = np.unique(hash_spans(mapped, starts, lengths), return_inverse=True)[1]
                text, place, length, period = find_runs(words, first, least)
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, place + period, 1)
                np.add.at(edge, place + length, -1)
                collapsed = _joined(data, starts, lengths, first, np.cumsum(edge)[:-1] == 0)
                by = np.argsort(text, kind="stable")
                runs = pa.StructArray.from_arrays([pa.array(x[by]) for x in (place - first[text], length, period)], ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[by], np.arange(high - low + 1)), pa.int32()), runs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(first), pa.int64()), listed, collapsed.cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return scan


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(``doc_id``, ``n_words``, ``runs``, ``collapsed``) for every row of ``docs`` (``doc_id``, ``text``).

    Words are what ASCII white space separates. A run is a longest stretch in which every word equals the one
    ``period`` words on, with the smallest such period, at least two periods and ``least`` words long;
    runs come by start, then period. ``collapsed`` keeps of each run only what its first period holds and
    joins the words by single blanks.

    Rows stay apart even if they repeat a ``doc_id`` or lack one; null and empty texts have no words,
    no runs and an empty ``collapsed``. Other columns of ``docs`` are not returned. Words are told apart by
    64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_scan(least), f"doc_id long, n_words long, {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line for each row of :func:`periodic_runs`: the number of runs, the longest (ties: the first, then
    the smallest period) and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
