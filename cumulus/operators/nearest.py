"""Exact nearest neighbours of many probes in a large item table, over several features at once.

Items lie in cells of about a thousand. A probe is first compared with the items of its own cell. The k-th best
distance found there is a bound: the neighbours lie in cells that come at least as near, mostly a few, and only
those are searched. Nothing is approximate, and no feature matters more to the search than another.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators.cells import Tree, into_cells, place, points_of
from cumulus.session import stored_once

ROWS_PER_CELL = 1024
PROBES_PER_TASK = 1 << 16
PAIRS_AT_ONCE = 1 << 20
SLACK = 1e-9  # more than any rounding of a distance


class Index(NamedTuple):
    """Items in their cells, ready to be searched."""

    items: DataFrame
    features: tuple[str, ...]
    order: tuple[str, ...]
    tree: Tree


def build_index(items: DataFrame, features: Sequence[str], order: Sequence[str], rows_per_cell: int = ROWS_PER_CELL) -> Index:
    """Place ``items`` in cells by ``features``. Items equally far from a probe rank by the ``order`` columns, which also
    name them in the result. Items with a NULL or NaN feature are left out."""
    items = items.select(*(F.col(f).cast("double").alias(f) for f in features), *order).dropna(subset=list(features))
    placed, tree = into_cells(items, features, rows_per_cell)
    return Index(placed, tuple(features), tuple(order), tree)


def _cell_by_cell(items: DataFrame, probes: DataFrame, features: Sequence[str], search, schema) -> DataFrame:
    """``search(items, probes)`` for every cell; the probes of a busy cell are dealt to several tasks."""
    busy = probes.groupBy("cell").agg(F.ceil(F.count("*") / PROBES_PER_TASK).cast("int").alias("tasks"))
    deal = F.pmod(F.xxhash64(*features), F.col("tasks")).cast("int")
    left = items.join(busy, "cell").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    right = probes.join(busy, "cell").withColumn("task", deal).drop("tasks")
    return left.groupBy("cell", "task").cogroup(right.groupBy("cell", "task")).applyInArrow(search, schema)


def _distances(items: np.ndarray, probes: np.ndarray, digits: int | None):
    """(first probe, distances of some probes to all items), block by block."""
    step = max(1, PAIRS_AT_ONCE // max(1, len(items)))
    for low in range(0, len(probes), step):
        total = np.zeros((len(probes[low:low + step]), len(items)))
        for item, probe in zip(items.T, probes.T):
            total += (probe[low:low + step, None] - item) ** 2
        total = np.sqrt(total)
        yield low, total if digits is None else np.round(total, digits)


def nearest(index: Index, probes: DataFrame, probe_key: str, k: int = 1, digits: int | None = None) -> DataFrame:
    """(``probe_key``, ``rank``, ``distance``, order columns): the ``k`` items nearest to each probe, or all if there
    are fewer, by plain Euclidean distance (rounded to ``digits`` before ranking, if given).

    ``probes`` holds ``probe_key`` and the features; those with a NULL or NaN feature get no rows. Equal probes are
    searched once, and of items with equal features only the first ``k`` by the order columns take part.
    """
    features, order, tree = index.features, index.order, index.tree
    first = Window.partitionBy(*features).orderBy(*order)
    items = index.items.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k).drop("copy")
    probes = probes.select(probe_key, *(F.col(f).cast("double").alias(f) for f in features)).dropna(subset=list(features))
    distinct = place(probes.select(*features).distinct(), features, tree)

    def points(table: pa.Table) -> np.ndarray:
        return points_of(table, features)

    def bound(cell: pa.Table, asking: pa.Table) -> pa.Table:
        """Every cell that may hold a neighbour, and within which distance."""
        at, radius = points(asking), tree.enough(points(asking), k)
        if cell.num_rows >= k:
            for low, found in _distances(points(cell), at, None):
                radius[low:low + len(found)] = np.partition(found, k - 1, axis=1)[:, k - 1]
        radius = radius * (1 + SLACK) + SLACK

        def near(who, low, high):
            gap = np.maximum(0, np.maximum(low - at[who], at[who] - high))
            return np.sqrt((gap ** 2).sum(1)) <= radius[who]

        who, cells = tree.touching(len(at), near)
        return pa.table([*map(pa.array, at[who].T), pa.array(radius[who]), pa.array(cells)], [*features, "radius", "cell"])

    def search(cell: pa.Table, asking: pa.Table) -> pa.Table:
        """The first ``k`` items of one cell for each probe, if they lie within its radius."""
        cell = cell.sort_by([(c, "ascending") for c in order])
        at, radius, parts = points(asking), asking.column("radius").to_numpy(), []
        for low, found in _distances(points(cell), at, digits):
            limit = radius[low:low + len(found)] + SLACK
            if cell.num_rows > k:
                limit = np.minimum(limit, np.partition(found, k - 1, axis=1)[:, k - 1])
            who, item = np.nonzero(found <= limit[:, None])
            by = np.lexsort((item, found[who, item], who))
            who, item = who[by], item[by]
            kept = np.arange(len(who)) - np.searchsorted(who, who) < k
            who, item = who[kept], item[kept]
            parts.append((low + who, item, found[who, item]))
        who, item, distance = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        named = cell.select(order).take(pa.array(item))
        return pa.table([*map(pa.array, at[who].T), pa.array(distance.astype(float)), *named.columns], [*features, "distance", *order])

    numbers = ", ".join(f"`{f}` double" for f in features)
    reach = stored_once(_cell_by_cell(items, distinct, features, bound, f"{numbers}, radius double, cell long"))
    named = [field for field in index.items.schema.fields if field.name in order]
    schema = T.StructType([*(T.StructField(f, T.DoubleType()) for f in (*features, "distance")), *sorted(named, key=lambda f: order.index(f.name))])
    best = _cell_by_cell(items, reach, features, search, schema)
    rank = F.row_number().over(Window.partitionBy(*features).orderBy("distance", *order))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return probes.join(best, list(features)).select(probe_key, "rank", "distance", *order)
