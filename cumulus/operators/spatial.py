"""Distance and rectangle joins between events and points, as equi-joins on cells.

Spark plans a join on ``distance <= r`` or ``between`` as a nested loop. Here both sides
get cell keys (a fixed grid for distances, cells of about equal size for rectangles), the join is
an ordinary equi-join on (plot, cell), and the exact test runs only on rows sharing a cell, so
the work follows the output rather than events x points.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators.cells import Tree, into_cells, points_of


def _cell(value, size):
    return F.floor(value / F.lit(size)).cast("long")


# Cells are a little larger than the radius: at exactly the radius, rounding in the division could
# otherwise put two points two cells apart.
CELL_MARGIN = 1 + 1e-9


def near_pairs(events: DataFrame, points: DataFrame, x_unit: float, y_unit: float,
               radius: float) -> DataFrame:
    """Every (event, point) of the same plot within ``radius`` screen units, ranked.

    Coordinates are scaled to screen units (x/x_unit, y/y_unit); cells are
    just over ``radius`` wide, so a point within the radius of an event lies in the event's cell or one
    of its eight neighbours. Each point is registered in its nine neighbouring cells (the
    point table is the smaller, static side; events, the large and growing side, keep one
    row each) and events join on their own cell. ``events`` needs event_id, plot_id, x, y;
    ``points`` point_id, plot_id, x, y. NULL coordinates match nothing. Returns the event
    columns plus point_id, distance and rank (1 = nearest, ties to the smaller point_id).
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    pts = (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
           .select("point_id", "plot_id", F.col("x").alias("px"), F.col("y").alias("py"),
                   _cell(F.col("x") / x_unit, radius * CELL_MARGIN).alias("__cx"),
                   _cell(F.col("y") / y_unit, radius * CELL_MARGIN).alias("__cy"), F.inline(offsets)))
    pts = pts.select("point_id", "plot_id", "px", "py", (F.col("__cx") + F.col("dx")).alias("cx"),
                     (F.col("__cy") + F.col("dy")).alias("cy"))
    ev = events.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    ev = ev.withColumns({"cx": _cell(F.col("x") / x_unit, radius * CELL_MARGIN),
                         "cy": _cell(F.col("y") / y_unit, radius * CELL_MARGIN)})
    joined = ev.join(pts, ["plot_id", "cx", "cy"]).drop("cx", "cy")
    du = (F.col("px") - F.col("x")) / F.lit(x_unit)
    dv = (F.col("py") - F.col("y")) / F.lit(y_unit)
    dist = F.sqrt(du * du + dv * dv)
    close = joined.withColumn("distance", dist).filter(F.col("distance") <= F.lit(radius))
    rank = F.row_number().over(Window.partitionBy("event_id").orderBy("distance", "point_id"))
    return close.withColumn("rank", rank.cast("int")).drop("px", "py")


class PlotIndex(NamedTuple):
    """Points with coordinates in cells, dense stretches in more of them, and the tree that finds cells."""

    points: DataFrame
    tree: Tree


def index_points(points: DataFrame, rows_per_cell: int = 4096) -> PlotIndex:
    """Prepare ``points`` (point_id, plot_id, x, y) for :func:`box_pairs`.

    A box travels once for every cell that it touches, so cells are large: most plots lie in one or two, and boxes
    over a crowded plot are not repeated for every few of its points.
    """
    located = points.where("plot_id is not null and not isnan(x) and not isnan(y) and x is not null and y is not null").select("point_id", "plot_id", F.col("x").alias("px"), F.col("y").alias("py"))
    return PlotIndex(*into_cells(located, ["plot_id", "px", "py"], rows_per_cell, alike=False))


def box_cells(boxes: DataFrame, tree: Tree) -> DataFrame:
    """Each box once for every cell that holds points of its plot or of plots around it and that it touches."""

    def touched(batches):
        for batch in batches:
            low, high = points_of(batch, ["plot_id", "x0", "y0"]), points_of(batch, ["plot_id", "x1", "y1"])
            who, cell = tree.touching(len(low), lambda who, least, most: ((least <= high[who]) & (most >= low[who])).all(1))
            found = batch.take(pa.array(who))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return boxes.mapInArrow(touched, T.StructType([*boxes.schema.fields, T.StructField("cell", T.LongType())]))


def box_pairs(boxes: DataFrame, points: DataFrame | PlotIndex) -> DataFrame:
    """Every (box, point) of the same plot with the point inside the box, edges included.

    ``boxes`` needs event_id, plot_id, x0 <= x1, y0 <= y1. A box joins the cells that it touches, so its share
    of the work follows the points in and right around it, wherever the plot's other points lie. Points may come
    indexed, to use them again.
    """
    index = points if isinstance(points, PlotIndex) else index_points(points)
    found = box_cells(boxes.where("plot_id is not null"), index.tree).join(index.points, ["plot_id", "cell"]).drop("cell")
    return found.where("px between x0 and x1 and py between y0 and y1").drop("px", "py")
