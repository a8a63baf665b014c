"""Lineage cuts, connected components, and comparing the members of groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder, so that a
    lost executor costs a reread and not the work before it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession) + "/cuts")
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a`` and ``b``, both bigint).

    Returns (``node``, ``component``), component being the smallest node reachable; nodes
    without a link to another are left out. Alternates the large-star and small-star steps,
    each a grouped minimum and a join, until the links no longer change; that takes a
    number of rounds that grows with the logarithm of the graph. Nothing is collected but
    one checksum a round.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
        links = cut(small.where("a <> b").distinct())


def paired_blocks(members: DataFrame, payload: DataFrame, block: int = 768) -> DataFrame:
    """Deal the members of every group into blocks so that each pair of members meets in one
    place, without ever making a row per pair.

    ``members`` has ``grp`` and ``id``; ``payload`` has ``id`` and what a comparison needs.
    A group of n members is cut into m = ceil(n / block) parts by a hash of the id, and each
    member is sent to the m pairs of parts that its own is in. Returns the payload with
    ``grp``, ``lo``, ``hi`` (the pair of parts) and ``part``, clustered and sorted by group
    and pair. Groups of one are left out.
    """
    sizes = members.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")
    dealt = (members.join(sizes, "grp").join(payload, "id")
             .withColumn("m", F.ceil(F.col("n") / block))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("m")))
             .withColumn("other", F.explode(F.expr("sequence(0L, m - 1)")))
             .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
             .drop("n", "m", "other"))
    return dealt.repartition("grp", "lo", "hi").sortWithinPartitions("grp", "lo", "hi")


def each_block(compare: Callable[[pd.DataFrame], pd.DataFrame | None]):
    """A ``mapInPandas`` function that hands every block of :func:`paired_blocks` to
    ``compare`` whole, and gathers the results."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["grp", "lo", "hi"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else []
            found = [compare(rows.iloc[s:e]) for s, e in zip(starts[:-1], starts[1:])]
            if found := [x for x in found if x is not None]:
                yield pd.concat(found, ignore_index=True)
            rest = rows.iloc[starts[-1]:] if len(rows) else None
        if rest is not None and len(rest) and (last := compare(rest)) is not None:
            yield last
    return run


def linked_members(ids: np.ndarray, weights: np.ndarray, linked: np.ndarray) -> pd.DataFrame | None:
    """Summary of a block's links: for every member with one, how many it has (counting each
    linked member's weight) and the smallest id that it reaches inside the block. These star
    links connect what the block's own links connect."""
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked, ids = linked[np.ix_(some, some)], ids[some]
    label = ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], top).min(axis=1))
        if (new == label).all():
            break
        label = new
    return pd.DataFrame({"a": ids, "b": label, "n": linked @ weights[some].astype(np.int64)})
