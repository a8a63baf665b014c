"""Long byte strings that occur more than once in a corpus, found by prefix-free parsing.

A rolling hash picks trigger positions from the bytes alone, so equal passages are cut
alike wherever they stand. All windows whose next trigger is the same position form one
phrase. Phrases that occur once are settled by a count; for repeated ones the dictionary of
distinct phrases with their contexts tells whether all of their windows occur again. Only
where equal continuations follow different beginnings or lead to different ends are shorter parts
of a phrase ranked, down to single windows, by the pair of dictionary phrase and suffix hash. Ranks are classes of equal
strings instead of an alphabetical order: what matters is which windows would stand side by
side in the suffix array with a common prefix of a whole window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.graph import cut
from cumulus.llm.words import ODD, mix, text_slices
from cumulus.sources.tables import read_table

LENGTH = 400
BASE = 0xD1342543DE82EF95
PIECE = 1 << 20
_powers: list = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        for_each = [np.full(n, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64))]
        for factors in for_each:
            factors[0] = 1
        _powers[:] = [np.cumprod(factors) for factors in for_each]
    return _powers[0], _powers[1]


class Hashes:
    """Hashes of any substring of ``data``, from prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, length: int) -> np.ndarray:
        """Of all substrings of one length, by start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n]


def phrases(data: np.ndarray, offsets: np.ndarray, length: int):
    """Phrases of every row: (row, first and end window start, trigger, core hash, context hash).

    A window's trigger is the least rolling hash among its first positions. Windows that share
    it are a phrase. The core follows the trigger and lies in all of them; the context spans them.
    """
    reach = 1 << (max(2, length * 7 // 10).bit_length() - 1)
    roll = max(1, min(16, length - reach))
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    if len(data) < length:
        return none
    hashes = Hashes(data)
    trigger = mix(hashes.every(roll)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(data) - roll + 1, dtype=np.uint64)
    step = 1
    while step < reach:
        trigger = np.minimum(trigger[:-step], trigger[step:])
        step *= 2
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    new = np.ones(len(trigger), bool)
    new[1:] = trigger[1:] != trigger[:-1]
    new[offsets[:-1][offsets[:-1] < len(new)]] = True
    low = np.flatnonzero(new)
    row = np.searchsorted(offsets, low, side="right") - 1
    high = np.minimum(np.append(low[1:], len(trigger)), ends[row])
    real = low < high
    low, high, row = low[real], high[real], row[real]
    at = (trigger[low] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    core = mix(hashes.of(at, at + length - reach + 1))
    shape = ((at - low).astype(np.uint64) << np.uint64(32)) | (high - low).astype(np.uint64)
    return row, low, high, at, core, mix(hashes.of(low, high + length - 1) + shape * ODD)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int):
    """A slice as it is, or one very long row in overlapping pieces: (start, bytes, offsets)."""
    if len(data) <= 3 * PIECE:
        yield 0, data, offsets
        return
    for s in range(0, len(data) - length + 1, PIECE):
        piece = data[s:s + PIECE + length - 1]
        yield s, piece, np.array([0, len(piece)])


def _phrase_rows(length: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("id")
            for begin, _, data, offsets in text_slices(batch.column("text")):
                for s, piece, at in _pieces(data, offsets, length):
                    row, low, high, trigger, core, context = phrases(piece, at, length)
                    yield _rows(ids.take(pa.array(row + begin)), low - at[row] + s, high - low, trigger - low, core, context)
    return run


def _rows(ids, start, n, lead, core, context) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(start), pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32)),
         pa.array(core.view(np.int64)), pa.array(context.view(np.int64))], ["id", "start", "n", "lead", "core", "context"])


def _block_rows(length: int, width: int):
    """Cut the phrases to be looked into at multiples of ``width`` before their trigger, and hash
    core and context of each block as those of a phrase."""
    def run(batches):
        for batch in batches:
            marks, owner = batch.column("open"), pc.list_parent_indices(batch.column("open")).to_numpy()
            start, n, lead, core = (marks.flatten().field(c).to_numpy() for c in ("start", "n", "lead", "core"))
            for begin, end, data, offsets in text_slices(batch.column("text")):
                for s, piece, _ in _pieces(data, offsets, length):
                    mine = (owner >= begin) & (owner < end)
                    if len(piece) < len(data):
                        mine &= (start >= s) & (start < s + PIECE)
                    mine = np.flatnonzero(mine)
                    least = (lead[mine] - n[mine] + 1) // width
                    blocks = lead[mine] // width - least + 1
                    mark = np.repeat(mine, blocks)
                    k = np.arange(len(mark)) - np.repeat(np.cumsum(blocks) - blocks - least, blocks)
                    far = np.minimum(lead[mark], k * width + width - 1).astype(np.int64)
                    near = np.maximum(lead[mark] - n[mark] + 1, k * width).astype(np.int64)
                    base = offsets[owner[mark] - begin] - s
                    trigger = base + start[mark] + lead[mark]
                    hashes = Hashes(piece)
                    inner = hashes.of(trigger - k * width, trigger - k * width - width + 1 + length)
                    inner = mix(inner + mix(core[mark].view(np.uint64) + k.astype(np.uint64)))
                    whole = hashes.of(trigger - far, trigger - near + length) + (far * length + near).astype(np.uint64) * ODD
                    yield _rows(batch.column("id").take(pa.array(owner[mark])), trigger - far - base, far - near + 1, far, inner, mix(whole))
    return run


def _cleaned(length: int):
    """Remove the bytes under the repeated windows."""
    def run(batches):
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                at = np.array([(r["start"], r["start"] + r["n"] - 1 + length) for r in ranges], np.int64).reshape(-1, 2)
                np.add.at(edges, at[:, 0], 1)
                np.add.at(edges, at[:, 1], -1)
                gone = np.cumsum(edges)[:-1] > 0
                out.append((int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                            hashlib.sha256(data[~gone].tobytes()).hexdigest(), data[~gone].tobytes()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.binary())], ["id", "removed", "spans", "sha256", "kept"])
    return run


PHRASES = "id long, start long, n int, lead int, core long, context long"


def _settled(found: DataFrame) -> DataFrame:
    """Of the phrases whose core occurs again: is the whole context repeated (``whole``), and must
    single parts be looked into (``open``)? That is so where a core has a context that occurs once;
    of contexts that occur more often, the first is looked into as a partner."""
    shared = found.groupBy("core").count().where("count > 1").select("core")
    found = cut(found.join(shared, "core", "left_semi"))
    dictionary = found.groupBy("core", "context").agg(F.count("*").alias("uses"), F.min(F.struct("id", "start")).alias("first"))
    several = dictionary.groupBy("core").agg((F.min("uses") == 1).alias("several"))
    first = (F.col("first.id") == F.col("id")) & (F.col("first.start") == F.col("start"))
    placed = found.join(dictionary, ["core", "context"]).join(several, "core")
    return cut(placed.select("id", "start", "n", "lead", "core", (F.col("uses") > 1).alias("whole"),
                             (F.col("several") & ((F.col("uses") == 1) | first)).alias("open")).where("whole or open"))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """For ``docs`` (``id``, ``text``): the texts with phrases that may repeat, and (``id``, ``start``, ``n``): runs of
    ``n`` window starts, all of which occur somewhere else too.

    Phrases that are neither repeated nor unique as a whole are cut into blocks of 16 windows, and
    such blocks into single windows.
    """
    placed = _settled(docs.mapInArrow(_phrase_rows(length), PHRASES))
    texts = cut(docs.join(placed.select("id").distinct(), "id", "left_semi"))
    runs = placed.where("whole")
    for width in (16, 1):
        marks = placed.where("open").groupBy("id").agg(F.collect_list(F.struct("start", "n", "lead", "core")).alias("open"))
        placed = _settled(texts.join(marks, "id").mapInArrow(_block_rows(length, width), PHRASES))
        runs = runs.union(placed.where("whole"))
    return texts, runs.select("id", "start", "n")


def _keyed(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``docs`` (``doc_id``, ``text``) with the key ``id`` of every row, and whether rows can share one.

    The key is doc_id. If some doc_id is null or repeated, it is a hash of doc_id and text, which only
    rows equal in both share.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
    return docs.withColumn("id", F.col("doc_id") if named else F.xxhash64("doc_id", "text")), not named


def _without(keyed: DataFrame, shared: bool, length: int) -> DataFrame:
    """(``id``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``), once for every key from which something goes."""
    texts, windows = repeated_windows(keyed.select("id", "text"), length)
    ranges = windows.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    out = (texts.join(ranges, "id").mapInArrow(_cleaned(length), "id long, removed long, spans long, sha256 string, kept binary")
           .withColumnsRenamed({"removed": "n_removed", "spans": "n_spans", "sha256": "kept_sha256"}))
    return out.dropDuplicates(["id"]) if shared else out


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(``doc_id``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``): texts, as UTF-8 bytes, without
    every byte that lies in a string of ``length`` bytes that also starts anywhere else.

    Returns the rows from which something goes; all others stay as they are. Strings never reach
    from one row into another. Every row is a text of its own, also if its doc_id is null or
    repeated; null texts are empty. Other columns are ignored.
    """
    keyed, shared = _keyed(docs)
    return keyed.select("id", "doc_id").join(_without(keyed, shared, length), "id").drop("id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated 400-byte strings takes from every document, and the digest of
    what stays."""
    keyed, shared = _keyed(read_table(spark, folder, "documents"))
    whole = keyed.select("id", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256"))
    zero = F.lit(0).cast("long")
    return whole.join(_without(keyed, shared, LENGTH).drop("kept"), "id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
