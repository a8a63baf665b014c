"""A reproducible shuffle of a corpus into shards, computable from the row number alone.

Rows are numbered in the order of a key over the whole table. A Feistel network permutes
the numbers 0 to n - 1; results outside that range are permuted again until they fall
inside (cycle walking). Place p lies in shard ``p % shards`` at slot ``p // shards``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.graph import cut
from cumulus.llm.words import mix
from cumulus.sources.tables import read_table

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The places of row ``numbers`` (each below ``n``) in the shuffle of ``n`` rows."""
    bits = max(2, int(n - 1).bit_length())
    right_bits = np.uint64(bits // 2)
    left_bits = np.uint64(bits) - right_bits
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], np.int64).view(np.uint64)))
    out = np.asarray(numbers).astype(np.uint64)
    left = np.arange(len(out))
    one = np.uint64(1)
    while len(left):
        x = out[left]
        a, b = x >> right_bits, x & ((one << right_bits) - one)
        for k in range(0, ROUNDS, 2):  # two rounds leave both halves as wide as they were
            a = a ^ (mix(b + keys[k]) & ((one << left_bits) - one))
            b = b ^ (mix(a + keys[k + 1]) & ((one << right_bits) - one))
        out[left] = a << right_bits | b
        left = left[out[left] >= n]
    return out.astype(np.int64)


def numbered(df: DataFrame, *order) -> tuple[DataFrame, int]:
    """``df`` with ``row_number`` (from 0, in the order given, without gaps) and its row count.

    The rows are sorted by range and stored; what the driver gets is one count per partition.
    """
    parts = cut(df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    counts = sorted((r["_part"], r["count"]) for r in parts.groupBy("_part").count().collect())
    begins, n = [], 0
    for part, count in counts:
        begins.append((part, n))
        n += count
    begins = df.sparkSession.createDataFrame(begins, "_part int, _begin long")
    return (parts.join(F.broadcast(begins), "_part")
            .withColumn("row_number", F.col("_begin") + F.col("_at")).drop("_part", "_at", "_begin"), n)


def with_places(rows: DataFrame, n: int, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a ``row_number`` below ``n``."""
    @F.pandas_udf(T.LongType())
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), n, seed))

    return (rows.withColumn("_place", place("row_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long")).drop("_place"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    Shards differ by one row at most (``law`` is ``rows``). ``size`` is the text's UTF-8 bytes
    plus 8 for the row's length prefix. Rows are numbered by doc_id (null first), then checksum
    and size, so a rerun agrees; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows, n = numbered(docs, "doc_id", "text_crc32", "size")
    return with_places(rows, n, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` added (replacing columns of those names), every row
    placed: rows that repeat a doc_id or have none are rows like any other."""
    rows, n = numbered(docs.withColumn("_crc", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), "doc_id", "_crc")
    return with_places(rows, n, shards, seed).drop("row_number", "_crc")
