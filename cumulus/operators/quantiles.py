"""Exact, linearly interpolated quantiles of one column, computed the same way at any size.

Distinct values are counted and dealt to partitions by range. One count per partition tells in
which partition each needed order statistic lies; only those values are looked at one by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import stored_once


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float] | None:
    """Interpolated quantiles of ``col`` (NULLs ignored) at ``probs``; None when empty."""
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counted = (values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).repartitionByRange("v")
               .withColumn("part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        sizes = sorted((r["part"], r["n"]) for r in counted.groupBy("part").agg(F.sum("c").alias("n")).collect())
        n = sum(size for _, size in sizes)
        if n == 0:
            return None
        ranks = sorted({min(n - 1, math.floor((n - 1) * p) + k) for p in probs for k in (0, 1)})
        wanted, before = F.lit(None).cast("array<bigint>"), 0
        for part, size in sizes:
            inside = [r - before for r in ranks if before <= r < before + size]
            if inside:
                wanted = F.when(F.col("part") == part, F.array(*map(F.lit, inside)).cast("array<bigint>")).otherwise(wanted)
            before += size
        begins = dict(zip((part for part, _ in sizes), [0, *_running(size for _, size in sizes)]))
        upto = counted.withColumn("want", wanted).filter("want is not null").withColumn(
            "upto", F.expr("sum(c) over (partition by part order by v)"))
        found = (upto.select("part", "v", F.explode("want").alias("rank"), "upto", "c")
                 .filter("rank < upto and rank >= upto - c").collect())
        order = {begins[r["part"]] + r["rank"]: r["v"] for r in found}
    finally:
        counted.unpersist()
    out = []
    for p in probs:
        h = (n - 1) * p
        low, high = order[math.floor(h)], order[min(n - 1, math.floor(h) + 1)]
        out.append(low + (h - math.floor(h)) * (high - low))
    return out


def _running(sizes):
    total = 0
    for size in sizes:
        total += size
        yield total


def group_quantiles(df: DataFrame, group: str, value: str, prob: float = 0.5) -> DataFrame:
    """(``group``, ``quantile``): the interpolated quantile of ``value`` in each group (NULLs ignored; groups
    without any other value are left out).

    Values are dealt by (group, value), so a group that holds most of the rows lies in many partitions, each with
    one range of its values. A window over those few counts tells in which range a group's middle is.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v is not null")
    counted = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")).repartitionByRange("g", "v")
    counted = stored_once(counted.withColumn("part", F.spark_partition_id()))
    ranges = counted.groupBy("g", "part").agg(F.sum("c").alias("held")).selectExpr(
        "g", "part", "held", "sum(held) over (partition by g order by part) - held as before", "sum(held) over (partition by g) as n")
    at = f"(n - 1) * {float(prob)!r}D"
    ranges = ranges.selectExpr("g", "part", "held", "before", f"floor({at}) as low", f"ceil({at}) as high", f"{at} - floor({at}) as share")
    wanted = ranges.where("low < before + held and high >= before").selectExpr(
        "g as in_group", "part as in_part", "before", "low", "high", "share")
    upto = counted.join(wanted, F.expr("g <=> in_group and part = in_part"))
    upto = upto.withColumn("upto", F.expr("before + sum(c) over (partition by g, part order by v)"))
    holds = "{0} < upto and {0} >= upto - c"
    return upto.groupBy(F.col("g").alias(group)).agg(F.expr(
        f"max(v) filter (where {holds.format('low')}) * (1 - max(share)) + max(v) filter (where {holds.format('high')}) * max(share)").alias("quantile"))
