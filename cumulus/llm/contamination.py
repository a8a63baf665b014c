"""Benchmark passages in documents, found with a Wu-Manber multi-pattern search over words.

The symbols are hashed words. For the last two words of a search window a shift table says
how far the window may move without passing an occurrence; where it may not move, the
window's word pair selects the test strings that end in it, and their words are compared.
All documents of a batch are searched side by side, one window each, so that a step is a
few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.words import ODD, hashed_words, mix, text_slices, word_bytes
from cumulus.sources.tables import read_table

WINDOW = 13
LANE = 512
TABLE_BITS = 20
BLOCK_WORDS = 2_000_000


class Patterns:
    """Search tables for word sequences of one length, each belonging to an item."""

    def __init__(self, words: np.ndarray, item: np.ndarray):
        order = np.lexsort(np.vstack([item, words.T[::-1]]))
        self.words, self.item = words[order], item[order]
        self.length = words.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.int16)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self.slot(self.words, end), self.length - end)
        slot = self.slot(self.words, self.length)
        by = np.argsort(slot, kind="stable")
        self.bucket, self.slots = by, slot[by]

    def slot(self, words: np.ndarray, end: int) -> np.ndarray:
        h = words[:, end - 1]
        if self.block == 2:
            h = mix(h + words[:, end - 2] * ODD)
        return (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, first: np.ndarray):
        """(start, pattern) of every occurrence that lies inside one row."""
        m = self.length
        if len(words) < m:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        h = mix(words[1:] + words[:-1] * ODD) if self.block == 2 else words
        slots = (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)  # by the block's first word
        # Lanes: each row's window starts, in stretches that are walked side by side.
        low, high = first[:-1], first[1:] - m + 1
        n = np.maximum(0, -(-(high - low) // LANE))
        row = np.repeat(np.arange(len(low)), n)
        at = low[row] + LANE * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
        end = np.minimum(at + LANE, high[row])
        found = []
        while len(at):
            slot = slots[at + m - self.block]
            shift = self.shift[slot]
            stop = shift == 0
            if stop.any():
                found.append(self.confirmed(words, at[stop], slot[stop]))
            at = at + np.maximum(shift, 1)
            live = at < end
            at, end = at[live], end[live]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def confirmed(self, words, at, slot):
        """Compare the words at ``at`` with every pattern of the bucket."""
        low, high = np.searchsorted(self.slots, slot, "left"), np.searchsorted(self.slots, slot, "right")
        n = high - low
        start = np.repeat(at, n)
        pattern = self.bucket[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        for k in range(self.length):
            same = words[start + k] == self.words[pattern, k]
            start, pattern = start[same], pattern[same]
        return start, pattern


def _pattern_sets(items, names: list, size: int) -> list[Patterns]:
    """The windows of some items, gathered by length."""
    by_length: dict[int, list] = {}
    for _, _, data, offsets in text_slices(pa.array(items, pa.string()), 1 << 40, 1 << 40):
        words, first = hashed_words(data, offsets, word_bytes())
        for k, (s, e) in enumerate(zip(first[:-1], first[1:])):
            if e > s:
                cut = np.lib.stride_tricks.sliding_window_view(words[s:e], min(size, e - s))
                by_length.setdefault(cut.shape[1], []).append((cut, np.full(len(cut), k)))
    return [Patterns(np.concatenate([w for w, _ in x]), np.concatenate([i for _, i in x])) for x in by_length.values()]


def _scan(shared):
    """Add the hits of one block of items to the two columns that gather them."""
    table = word_bytes()

    def run(batches):
        names, sets = shared.value
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                words, first = hashed_words(data, offsets, table)
                part = batch.slice(begin, end - begin)
                hits, items = part.column("_hits").to_pylist(), part.column("_items").to_pylist()
                for patterns in sets:
                    start, pattern = patterns.search(words, first)
                    row = np.searchsorted(first, start, side="right") - 1
                    for r in np.unique(row):
                        mine = row == r
                        begins = np.unique(start[mine]) - first[r]
                        gap = np.flatnonzero(np.diff(begins) > patterns.length)
                        edges = zip(begins[np.r_[0, gap + 1]], begins[np.r_[gap, len(begins) - 1]] + patterns.length)
                        hits[r] = (hits[r] or []) + [int(x) for edge in edges for x in edge]
                        items[r] = sorted({*(items[r] or []), *(names[i] for i in np.unique(patterns.item[pattern[mine]]))})
                columns = {name: part.column(name) for name in part.schema.names}
                columns["_n"] = pa.array(np.diff(first), pa.int64())
                columns["_hits"] = pa.array(hits, pa.list_(pa.int64()))
                columns["_items"] = pa.array(items, pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def _covered(ranges) -> int:
    """Length of the union of the ranges laid end to end in ``ranges``."""
    total, reach = 0, 0
    for s, e in sorted(zip((ranges or [])[::2], (ranges or [])[1::2])):
        total += max(0, e - max(s, reach))
        reach = max(reach, e)
    return total


def marked(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an occurrence of a window of ``size``
    consecutive words of an item), ``items`` (the item_ids found, as sorted strings) and
    ``contaminated`` (at least one word and a twentieth of the words hit).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. An item of
    fewer words is one window, one without words none; null texts have none. Items without
    item_id mark words but are not named. Columns of the names added are replaced, others pass.
    The benchmark is read in blocks of about ``block_words`` words; each is broadcast for one scan
    inside the same pass over the documents, so tasks hold a bounded part at a time.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "n_hit", "items", "contaminated")
    names = out.columns
    out = (out.withColumn("_n", F.lit(0).cast("long")).withColumn("_hits", F.lit(None).cast("array<bigint>"))
           .withColumn("_items", F.lit(None).cast("array<string>")))
    schema = out.schema
    held: list = []

    def scan(df, rows):
        sets = _pattern_sets([r["text"] for r in rows], [], size)
        return df.mapInArrow(_scan(spark.sparkContext.broadcast(([r["item_id"] for r in rows], sets))), schema)

    length = 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct().toLocalIterator():
        held.append(item)
        length += len(item["text"]) // 5
        if length > block_words:
            out, held, length = scan(out, held), [], 0
    out = scan(out, held)
    covered = F.udf(lambda ranges: _covered(ranges), "long")
    hit = F.when(F.col("_hits").isNull(), F.lit(0).cast("long")).otherwise(covered("_hits"))
    return (out.withColumn("_hit", hit)
            .select(*names, F.col("_n").alias("n_words"), F.col("_hit").alias("n_hit"),
                    F.array_sort(F.filter(F.coalesce("_items", F.array().cast("array<string>")), F.isnotnull)).alias("items"),
                    ((F.col("_hit") > 0) & (20 * F.col("_hit") >= F.col("_n"))).alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in which items'."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return marked(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
