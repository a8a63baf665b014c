"""Near-duplicate texts: a Jaccard join on word shingles through a MinHash LSH forest.

Every distinct text gets a MinHash signature that is cut into the labels of several prefix
tries. Texts under one prefix are compared by signature first, which groups the likely
ones; inside those groups every pair is then verified on the whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.graph import components, cut, each_block, linked_members, paired_blocks
from cumulus.llm.words import hashed_words, mix, per_row, text_slices, windows, word_bytes
from cumulus.sources.tables import read_table

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TRIES = 16
LONGEST_PREFIX = 12
RECALL = 0.998


def prefix_length(threshold: float = THRESHOLD, tries: int = TRIES, recall: float = RECALL,
                  longest: int = LONGEST_PREFIX) -> int:
    """How many hashes of a trie's label two texts must share: starting from the whole label,
    the prefix is shortened until a pair at ``threshold`` meets in some trie with
    probability ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - threshold**depth) ** tries < recall:
        depth -= 1
    return depth


def _shingles(column, size: int):
    table = word_bytes()
    for begin, end, data, offsets in text_slices(column):
        words, first = hashed_words(data, offsets, table)
        hashes, row = windows(words, first, size)
        yield begin, end, (hashes >> np.uint64(32)).astype(np.uint32), np.searchsorted(row, np.arange(end - begin + 1))


def _signatures(size: int, tries: int, depth: int):
    rng = np.random.default_rng(20)
    times = rng.integers(0, 2**31, tries * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = rng.integers(0, 2**32, tries * depth, dtype=np.uint32)

    def run(batches):
        for batch in batches:
            for begin, end, hashes, first in _shingles(batch.column("text"), size):
                least = np.empty((tries * depth, end - begin), np.uint32)
                for k in range(tries * depth):
                    h = hashes * times[k] + plus[k]
                    least[k] = per_row(np.minimum, h ^ (h >> np.uint32(15)), first, 0)
                label = np.zeros((tries, end - begin), np.uint64)
                for k in range(depth):
                    label = mix(label + least[k::depth].astype(np.uint64) + np.arange(1, tries + 1, dtype=np.uint64)[:, None])
                full = np.flatnonzero(np.diff(first))
                short = least.astype(np.uint8).T[full]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[begin:end].take(pa.array(full)),
                    pa.array(list(label.T[full].view(np.int64)), pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in short], pa.binary())], ["id", "labels", "signature"])
    return run


def _shingle_sets(size: int):
    def run(batches):
        for batch in batches:
            for begin, end, hashes, first in _shingles(batch.column("text"), size):
                sets = [np.unique(hashes[s:e]).tobytes() for s, e in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[begin:end], batch.column("copies")[begin:end], pa.array(sets, pa.binary())],
                    ["id", "copies", "shingles"])
    return run


def _compared(rows: pd.DataFrame, alike: np.ndarray) -> pd.DataFrame | None:
    """Keep the pairs that belong to this block: between its two parts, or inside its one."""
    np.fill_diagonal(alike, False)
    if rows["lo"].iloc[0] != rows["hi"].iloc[0]:
        part = rows["part"].to_numpy()
        alike &= part[:, None] != part[None, :]
    return linked_members(rows["id"].to_numpy(), rows["copies"].to_numpy(), alike)


def _likely(threshold: float):
    """Compare one-byte signatures; the bound lies five standard errors under the threshold."""
    def compare(rows):
        m = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        k = m.shape[1]
        least = k * threshold - 5 * np.sqrt(k * threshold * (1 - threshold))
        same = np.zeros((len(m), len(m)), np.int16)
        for column in m.T:
            same += column[:, None] == column[None, :]
        return _compared(rows, same >= least)
    return compare


def _verified(threshold: float):
    """Exact Jaccard similarity of all pairs of a block by products of incidence matrices."""
    def compare(rows):
        sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
        sizes = np.array([len(x) for x in sets])
        shingle, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(sets)), sizes)
        shared = n > 1
        place = np.cumsum(shared) - 1
        keep = shared[column]
        member, column = member[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for low in range(0, int(shared.sum()), width):
            s, e = np.searchsorted(column, [low, low + width])
            has = np.zeros((len(sets), width), np.float32)
            has[member[s:e], column[s:e] - low] = 1
            common += has @ has.T
        either = sizes[:, None] + sizes[None, :] - common.astype(np.float64)
        return _compared(rows, common >= threshold * either - 1e-9)
    return compare


LINKS = "a long, b long, n long"


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS,
                    tries: int = TRIES, recall: float = RECALL) -> DataFrame:
    """One row per doc_id: ``class_id`` (smallest doc_id with exactly this text), ``n_links``
    (other documents whose sets of ``size``-word shingles have a Jaccard similarity of at
    least ``threshold``, exact copies included), ``group_id`` (smallest doc_id reachable over
    links) and ``kept`` (whether the document is its group's first).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. A text of
    fewer than ``size`` words is one shingle; null texts, texts without words and rows without
    doc_id link with nothing, and rows without doc_id are not returned. Rows that repeat a
    doc_id count as one document, represented by its greatest text. Other columns are ignored.
    """
    depth = prefix_length(threshold, tries, recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    digest = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    digest = digest.groupBy("doc_id").agg(F.max("digest").alias("digest"))
    by_text = digest.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    classes = cut(digest.join(by_text, "digest").select("doc_id", "class_id", "copies"))
    firsts = classes.where("doc_id = class_id").select(F.col("doc_id").alias("id"), "copies")

    signed = cut(docs.select(F.col("doc_id").alias("id"), "text")
                 .mapInArrow(_signatures(size, tries, depth), "id long, labels array<long>, signature binary")
                 .join(firsts, "id").dropDuplicates(["id"]))
    under = signed.select(F.explode("labels").alias("grp"), "id")
    likely = (paired_blocks(under, signed.select("id", "copies", "signature"))
              .mapInPandas(each_block(_likely(threshold)), LINKS))
    groups = cut(components(likely.select("a", "b")))

    texts = (docs.withColumnRenamed("doc_id", "id").join(groups.select(F.col("node").alias("id")), "id")
             .join(firsts, "id").select("id", "copies", "text")
             .mapInArrow(_shingle_sets(size), "id long, copies long, shingles binary").dropDuplicates(["id"]))
    verified = cut(paired_blocks(groups.select(F.col("component").alias("grp"), F.col("node").alias("id")), texts)
                   .mapInPandas(each_block(_verified(threshold)), LINKS))
    counts = verified.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    reach = components(verified.select("a", "b")).select(F.col("node").alias("class_id"), "component")
    worded = signed.select(F.col("id").alias("class_id"), F.lit(True).alias("worded"))
    found = (classes.join(worded, "class_id", "left").join(counts, "class_id", "left").join(reach, "class_id", "left"))
    group = F.when(F.col("worded"), F.coalesce("component", "class_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "class_id",
        F.when(F.col("worded"), F.coalesce("others", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
        group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates.

    A document is what has one doc_id (null is one too) and one text: different texts under one id are judged
    apart, and of rows that repeat both, one stays. The smallest doc_id of a group stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), **how)
    grouped = found.select(F.col("doc_id").alias("_key"), "group_id").join(keyed.select("_key", "doc_id"), "_key")
    first = grouped.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_key")).getField("_key").alias("_first"))
    kept = keyed.join(grouped.join(first, "group_id").where("_key <> _first").select("_key"), "_key", "left_anti")
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key")
    single = kept.join(repeated, "_key", "left_anti")
    return single.unionByName(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every document of the folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
