"""Mixing overlapping sources to target weights by a minimum-cost flow.

Documents are added up by the set of sources that they belong to. A flow network routes
their words to the sources' quotas; taking a document again costs more each time, so that
repeats are spread and come last. Each set's share is then filled with documents in the
order of a seeded hash.
"""

from __future__ import annotations

from collections import deque
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.graph import cut
from cumulus.sources.tables import read_table

WEIGHTS = (3, 1, 2)
REPEATS = 2
BUCKETS = 4096
SLICES = 64


def quotas(sizes: dict, share: float = 1.5, weights=WEIGHTS, most: float = REPEATS) -> dict:
    """Each source's target: ``share`` of all words dealt by weights, which repeat over the sources
    in code-point order (None last). No target exceeds ``most`` times its source; what is cut
    off is dealt to the others by weight until all fit."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, target, open_ = share * sum(sizes.values()), {}, list(order)
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * each > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * each for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def min_cost_flow(amounts: dict, targets: dict, repeats: int = REPEATS) -> dict:
    """Words to take of each set of sources: {(set, source): words}.

    ``amounts`` maps tuples of sources to the words of the documents in exactly those sources. The
    k-th pass over a set costs k squared a word. Augments along cheapest paths.
    """
    graph: dict = {}

    def arc(a, b, capacity, cost):
        graph.setdefault(a, {})[b] = [capacity, cost]
        graph.setdefault(b, {}).setdefault(a, [0, -cost])

    for group, words in amounts.items():
        for k in range(repeats):
            arc("from", ("pass", group, k), words, k * k)
            arc(("pass", group, k), ("set", group), words, 0)
        for source in group:
            arc(("set", group), ("source", source), repeats * words, 0)
    for source, words in targets.items():
        arc(("source", source), "to", round(words), 0)
    while "from" in graph and "to" in graph:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            a = queue.popleft()
            for b, (capacity, price) in graph[a].items():
                if capacity > 0 and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + price, a
                    queue.append(b)
        if "to" not in cost:
            break
        path, b = [], "to"
        while b != "from":
            path.append((via[b], b))
            b = via[b]
        least = min(graph[a][b][0] for a, b in path)
        for a, b in path:
            graph[a][b][0] -= least
            graph[b][a][0] += least
    return {(group, source): graph[("source", source)][("set", group)][0] for group in amounts for source in group}


def _filled(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that fit one after the other, by rank, into what is left of their gap."""
    rows = rows.sort_values("rank", ignore_index=True)
    gap, taken = (int(rows["gap"].iloc[0]) if len(rows) else 0), []
    for at, size in enumerate(rows["size"].tolist()):
        if size <= gap:
            gap -= size
            taken.append(at)
    return rows.loc[taken, ["sources", "rank"]]


def selection(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which documents fill each set's share: (``sources``, ``whole``, ``bound``) and (``sources``, ``rank``).

    ``rows`` has ``sources``, ``size`` and ``rank`` (a seeded hash); ``wanted`` has ``sources``, ``whole`` (how often
    ``rows`` has ``sources``, ``size`` and ``rank`` (a seeded hash); ``wanted`` has ``sources``, ``whole`` (how often
    every document is taken) and ``rest`` (further words). Once more are taken the documents with a
    rank up to ``bound`` and those of the second table, which close the gap that the next
    document was too long for. Ranks are counted in buckets first; only the bucket in which
    the share ends is ordered. The gap is filled in the order of ranks with every document that
    still fits, until none does. Since the gap only shrinks, those taken of one size are the first
    of that size, and no more than fit into the gap; only these are looked at, whose number depends
    on the gap and not on the corpus.
    """
    width = (1 << 62) // BUCKETS
    rows = rows.where("size > 0").withColumn("bucket", F.expr(f"rank div {width}L"))
    sums = rows.groupBy("sources", "bucket").agg(F.sum("size").alias("words")).join(F.broadcast(wanted), "sources")
    upto = F.expr("sum(words) over (partition by sources order by bucket)")
    ends = (sums.withColumn("upto", upto).where("upto > rest").groupBy("sources", "rest")
            .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("end")))
    last = rows.join(F.broadcast(ends), "sources").where("bucket = end.bucket")
    last = last.groupBy("sources", "rank", "rest", "end").agg(F.sum("size").alias("size"))
    last = last.withColumn("sum", F.expr("end.before + sum(size) over (partition by sources order by rank)"))
    inside = last.groupBy("sources").agg(
        F.max(F.when(F.col("sum") <= F.col("rest"), F.struct("rank", "sum"))).alias("fit"), F.first("end").alias("end"))
    found = (wanted.join(inside, "sources", "left").select(
        "sources", "whole",
        F.when(F.col("end").isNull(), F.lit(1 << 62)).otherwise(F.coalesce("fit.rank", F.col("end.bucket") * width - 1)).alias("bound"),
        F.when(F.col("end").isNull(), F.lit(0)).otherwise(F.col("rest") - F.coalesce("fit.sum", "end.before")).cast("long").alias("gap")))
    found = cut(found)
    spare = (rows.join(F.broadcast(found), "sources").where("rank > bound and size <= gap")
             .groupBy("sources", "rank", "gap").agg(F.sum("size").alias("size")).where("size <= gap"))
    # First within slices of each size, as one size can be that of most documents.
    for part in (f"size, rank % {SLICES}", "size"):
        place = F.expr(f"row_number() over (partition by sources, {part} order by rank)")
        spare = spare.withColumn("place", place).where("place * size <= gap").drop("place")
    extra = spare.groupBy("sources").applyInPandas(_filled, "sources string, rank long")
    return found.drop("gap"), cut(extra)


def mixed(docs: DataFrame, share: float = 1.5, weights=WEIGHTS, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``sources``: the array of sources that a document belongs to) with
    ``size`` (words between ASCII white space), ``copies`` (how often the mix takes it, at most
    ``repeats`` times) and ``quotas`` (map of its sources to (``words``, ``target``)).

    Null texts have no words and are not taken. A document without sources, or with null for
    them, is never taken; a null source is a source of its own. A document in several sources adds its words to each one's
    size. Rows equal in doc_id and text share one rank and are taken alike. The driver holds one number for every
    distinct set of sources. Columns of the names added are replaced, others pass.
    """
    docs = docs.drop("size", "copies", "quotas", "_sources", "_rank")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rank = F.xxhash64(F.lit(seed), F.col("doc_id"), "text").bitwiseAND((1 << 62) - 1)
    out = (docs.withColumn("size", size).withColumn("_rank", rank)
           .withColumn("_sources", F.transform(F.array_sort(F.array_distinct(F.coalesce("sources", F.array()))),
                                               lambda s: F.struct(s.alias("name")))))
    rows = cut(out.select(F.to_json("_sources").alias("sources"), "_sources", "size", F.col("_rank").alias("rank")))
    groups = {r["sources"]: (tuple(s["name"] for s in r["names"]), r["words"]) for r in rows.groupBy("sources").agg(
        F.first("_sources").alias("names"), F.sum("size").alias("words")).collect()}
    sizes = reduce(lambda all_, g: all_ | {s: all_.get(s, 0) + g[1] for s in g[0]}, groups.values(), {})
    target = quotas(sizes, share, weights, repeats)
    flow = min_cost_flow(dict(groups.values()), target, repeats)
    plan = []
    for key, (names, words) in groups.items():
        taken = sum(flow[names, s] for s in names)
        whole = min(repeats, taken // words) if words else 0
        plan.append((key, whole, taken - whole * words, [(s, sizes[s], float(target[s])) for s in names]))
    plan = docs.sparkSession.createDataFrame(
        plan, "sources string, whole int, rest long, quotas array<struct<source: string, words: bigint, target: double>>")
    chosen, extra = selection(rows.drop("_sources"), plan.drop("quotas"))
    chosen = chosen.join(plan.select("sources", "quotas"), "sources")
    chosen = chosen.withColumnsRenamed({"whole": "_whole", "bound": "_bound", "sources": "_key"})
    extra = extra.select(F.col("sources").alias("_key"), F.col("rank").alias("_rank"), F.lit(True).alias("_extra"))
    again = ((F.col("_rank") <= F.col("_bound")) | F.col("_extra").isNotNull()) & (F.col("_whole") < repeats)
    copies = F.when(F.col("size") > 0, F.col("_whole") + again.cast("int")).otherwise(0)
    return (out.withColumn("_key", F.to_json("_sources")).join(F.broadcast(chosen), "_key")
            .join(F.broadcast(extra), ["_key", "_rank"], "left")
            .withColumn("copies", copies).drop("_key", "_sources", "_rank", "_whole", "_bound", "_extra"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and its source's size and
    target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    return mixed(docs).select(
        "doc_id", "size", F.col("quotas")[0]["words"].alias("source_size"), F.col("quotas")[0]["target"].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"))


def with_copies(docs: DataFrame, **how) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its number of copies, by its column
    ``source``."""
    out = mixed(docs.withColumn("sources", F.array("source")), **how)
    return (out.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*docs.columns))
