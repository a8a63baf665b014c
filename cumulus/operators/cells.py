"""A table's rows in cells of about equal size over several numeric columns, however unevenly they lie.

Space is halved again and again at the median of the column that spreads most, so a dense corner gets many small
cells, an empty stretch none, and a far outlier costs one cell. What tasks need to find cells is the tree of splits
and boxes: at most ``MAX_CELLS`` cells, below 20 MB, however many rows there are. Splits follow from ``SAMPLE`` rows;
all rows are then placed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CELLS = 1 << 16
SAMPLE = 1 << 19


class Tree(NamedTuple):
    """Inner nodes come first, the children of node n being 2n + 1 and 2n + 2; the last level are the cells."""

    depth: int
    axis: np.ndarray
    split: np.ndarray
    low: np.ndarray  # each node's box: the smallest and largest values of its rows
    high: np.ndarray
    rows: np.ndarray

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point belongs to."""
        node, every = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[every, self.axis[node]] >= self.split[node])
        return node

    def enough(self, points: np.ndarray, k: int) -> np.ndarray:
        """A distance from each point within which there are ``k`` rows, or all: to the far corner of the
        smallest box around the point's cell that holds so many."""
        node = self.cell(points)
        while (few := (self.rows[node] < k) & (node > 0)).any():
            node = np.where(few, (node - 1) // 2, node)
        return np.sqrt((np.maximum(abs(points - self.low[node]), abs(points - self.high[node])) ** 2).sum(1))

    def touching(self, n: int, near) -> tuple[np.ndarray, np.ndarray]:
        """(query, cell) for each of ``n`` queries and every cell whose box ``near(query, low, high)`` accepts."""
        who, node = np.arange(n), np.zeros(n, np.int64)
        for level in range(self.depth + 1):
            if level:
                who, node = np.repeat(who, 2), np.column_stack([2 * node + 1, 2 * node + 2]).ravel()
            held = self.rows[node] > 0
            who, node = who[held], node[held]
            good = near(who, self.low[node], self.high[node])
            who, node = who[good], node[good]
        return who, node


def points_of(table, columns: Sequence[str]) -> np.ndarray:
    """Columns of an Arrow table or batch side by side, as numbers."""
    return np.column_stack([table.column(c).to_numpy().astype(float) for c in columns])


def place(df: DataFrame, columns: Sequence[str], tree: Tree) -> DataFrame:
    """``df`` with the ``cell`` of each row; ``columns`` must not be NULL."""
    splits = tree._replace(low=None, high=None, rows=None)

    def placed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(splits.cell(points_of(batch, columns)))], [*batch.schema.names, "cell"])

    return df.mapInArrow(placed, T.StructType([*df.schema.fields, T.StructField("cell", T.LongType())]))


def into_cells(df: DataFrame, columns: Sequence[str], rows_per_cell: int, alike: bool = True) -> tuple[DataFrame, Tree]:
    """``df`` with the ``cell`` of each row, and the tree that finds cells.

    ``columns`` must not be NULL. Unless they are ``alike``, each one's spread is measured in its own middle half.
    """
    seen = Observation()
    drawn = (df.select(*(F.col(c).cast("double") for c in columns)).observe(seen, F.count(F.lit(1)).alias("n"))
             .orderBy(F.xxhash64(*columns)).limit(SAMPLE).toPandas().to_numpy())
    depth = min(int(math.log2(MAX_CELLS)), max(0, math.ceil(math.log2(max(1, seen.get["n"]) / rows_per_cell))))
    unit = np.ones(len(columns))
    if not alike and len(drawn):
        unit = np.subtract(*np.quantile(drawn, [0.75, 0.25], axis=0))
        unit[unit == 0] = 1
    axis, split, parts = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1), [drawn]
    for node in range(len(axis)):
        part = parts[node]
        if len(part):
            axis[node] = np.argmax((part.max(0) - part.min(0)) / unit)
            values = part[:, axis[node]]
            above = values[values > values.min()]
            split[node] = max(np.median(values), above.min()) if len(above) else values[0]
        right = part[:, axis[node]] >= split[node]
        parts += [part[~right], part[right]]

    low, high = np.full(((2 << depth) - 1, len(columns)), np.inf), np.full(((2 << depth) - 1, len(columns)), -np.inf)
    tree = Tree(depth, axis, split, low, high, np.zeros(len(low), np.int64))
    placed = place(df, columns, tree)
    bounds = (F.array(F.min(c).cast("double"), F.max(c).cast("double")) for c in columns)
    for cell in placed.groupBy("cell").agg(F.count("*").alias("n"), *bounds).collect():
        low[cell.cell], high[cell.cell] = np.array(cell[2:]).T
        tree.rows[cell.cell] = cell.n
    for node in reversed(range(len(axis))):
        children = slice(2 * node + 1, 2 * node + 3)
        low[node], high[node], tree.rows[node] = low[children].min(0), high[children].max(0), tree.rows[children].sum()
    return placed, tree
