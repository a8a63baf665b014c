"""Scatter-plot interaction logs: which points each click, hover and brush touches, and
the selection and hover state of every session.

Events are deduplicated by event_id (a redelivered event is one event) and ordered by
(ts, event_id), never by arrival. "Near" means within ``radius`` screen pixels, with
``x_unit`` and ``y_unit`` data units per pixel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.spatial import PlotIndex, box_pairs, near_pairs
from cumulus.sources.tables import read_table

X_UNIT = 0.007
Y_UNIT = 0.06
RADIUS = 5.0
POINTS_ACTIONS = ("click", "dblclick", "hover")


def plot_events(spark: SparkSession, data_dir: str, unique: bool = True) -> DataFrame:
    """The event log; ``unique`` keeps one row per event_id (a shuffle by event_id).

    Jobs whose only consumers are order-free maxima over (ts, event_id) can skip it: a
    redelivered copy of an event yields the same maximum.
    """
    events = read_table(spark, data_dir, "plot_events")
    return events.dropDuplicates(["event_id"]) if unique else events


def plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of every plot (id, plot, coordinates)."""
    return read_table(spark, data_dir, "plot_points").select("point_id", "plot_id", "x", "y")


# ---------------------------------------------------------------- touches

def near(events: DataFrame, points: DataFrame, x_unit=X_UNIT, y_unit=Y_UNIT, radius=RADIUS) -> DataFrame:
    """Points near each click, double-click and hover event, ranked by distance."""
    ev = events.filter(F.col("action").isin(*POINTS_ACTIONS)).select(
        "event_id", "session_id", "plot_id", "action", "ts", "x", "y")
    return near_pairs(ev, points, x_unit, y_unit, radius)


def near_points(spark: SparkSession, data_dir: str, x_unit: float = X_UNIT,
                y_unit: float = Y_UNIT, radius: float = RADIUS) -> DataFrame:
    """Points near every click, double-click and hover, ranked by distance."""
    pairs = near(plot_events(spark, data_dir), plot_points(spark, data_dir), x_unit, y_unit, radius)
    return pairs.select("event_id", "session_id", "action", "point_id", "distance", "rank")


def brushed(events: DataFrame, points: DataFrame | PlotIndex) -> DataFrame:
    """Points inside each complete brush rectangle (corner order does not matter)."""
    br = events.filter((F.col("action") == "brush") & F.col("x").isNotNull() & F.col("y").isNotNull()
                       & F.col("x2").isNotNull() & F.col("y2").isNotNull())
    br = br.select("event_id", "session_id", "plot_id", "ts",
                   F.least("x", "x2").alias("x0"), F.greatest("x", "x2").alias("x1"),
                   F.least("y", "y2").alias("y0"), F.greatest("y", "y2").alias("y1"))
    return box_pairs(br, points)


def box_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points inside every complete brush rectangle."""
    return brushed(plot_events(spark, data_dir), plot_points(spark, data_dir)).select(
        "event_id", "session_id", "point_id")


def coincident(events: DataFrame, points: DataFrame, **units) -> DataFrame:
    """Each click or double-click extended from its nearest point to every point of the
    plot at exactly the same coordinates."""
    picks = near(events.filter(F.col("action").isin("click", "dblclick")), points, **units)
    picks = picks.filter(F.col("rank") == 1).join(
        points.select("point_id", F.col("x").alias("px"), F.col("y").alias("py")), "point_id")
    picks = picks.select("event_id", "session_id", "plot_id", "action", "ts", "px", "py")
    same = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "point_id", "plot_id", F.col("x").alias("px"), F.col("y").alias("py"))
    return picks.join(same, ["plot_id", "px", "py"]).drop("px", "py")


def coincident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point at the coordinates of each click's or double-click's pick."""
    return coincident(plot_events(spark, data_dir), plot_points(spark, data_dir)).select(
        "event_id", "session_id", "action", "point_id")


# ---------------------------------------------------------------- state

def selection_effects(events: DataFrame, points: DataFrame, indexed: PlotIndex | None = None) -> DataFrame:
    """One row per (event, point) an event selects (click, brush) or deselects (dblclick).

    ``indexed`` are the same points prepared for rectangles, if that is already done.
    """
    picks = coincident(events, points).select(
        "session_id", "plot_id", "point_id", "ts", "event_id",
        (F.col("action") == "click").alias("selects"))
    boxes = brushed(events, indexed or points).select(
        "session_id", "plot_id", "point_id", "ts", "event_id", F.lit(True).alias("selects"))
    return picks.unionByName(boxes)


def final_selection(effects: DataFrame) -> DataFrame:
    """Points whose last effect, by (ts, event_id), is a select.

    The maximum of (ts, event_id, selects) is order-free and idempotent, so it gives the
    same state whatever order or how often the effects are seen.
    """
    last = effects.groupBy("session_id", "point_id").agg(
        F.max(F.struct("ts", "event_id", "selects", "plot_id")).alias("m"))
    return last.filter(F.col("m.selects")).select(
        "session_id", F.col("m.plot_id").alias("plot_id"), "point_id",
        F.col("m.ts").alias("selected_at"))


def selection(events: DataFrame, points: DataFrame) -> DataFrame:
    """Points selected at the end of each session."""
    return final_selection(selection_effects(events, points))


def selection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the selected points with the time they were last selected."""
    return selection(plot_events(spark, data_dir, unique=False), plot_points(spark, data_dir))


def latest_hovers(events: DataFrame) -> DataFrame:
    """Each session's latest hover by (ts, event_id) (map-side partial maxima)."""
    hovers = events.filter(F.col("action") == "hover")
    last = hovers.groupBy("session_id").agg(
        F.max(F.struct("ts", "event_id", "plot_id", "x", "y")).alias("m"))
    return last.select("session_id", F.col("m.plot_id").alias("plot_id"),
                       F.col("m.event_id").alias("event_id"), F.col("m.ts").alias("ts"),
                       F.col("m.x").alias("x"), F.col("m.y").alias("y"))


def hover(events: DataFrame, points: DataFrame, **units) -> DataFrame:
    """Per session: its latest hover and the hover's nearest point (NULL when none)."""
    latest = latest_hovers(events)
    nearest_pt = near_pairs(latest.select("event_id", "plot_id", "x", "y"), points,
                            units.get("x_unit", X_UNIT), units.get("y_unit", Y_UNIT),
                            units.get("radius", RADIUS))
    nearest_pt = nearest_pt.filter(F.col("rank") == 1).select("event_id", "point_id", "distance")
    return latest.join(nearest_pt, "event_id", "left").select(
        "session_id", "plot_id", F.col("event_id").alias("hover_event_id"),
        F.col("x").alias("hover_x"), F.col("y").alias("hover_y"), "point_id", "distance")


def hover_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the latest hover and its highlighted point."""
    return hover(plot_events(spark, data_dir, unique=False), plot_points(spark, data_dir))


def table_rows(events: DataFrame, points: DataFrame) -> DataFrame:
    """Per session: the active brush's points (source brush) then the last click's near
    points (source click, with rank). The brush is active unless a click or double-click
    comes after it."""
    key = F.struct("ts", "event_id")
    last = events.groupBy("session_id").agg(
        F.max(F.when(F.col("action") == "brush", key)).alias("brush"),
        F.max(F.when(F.col("action").isin("click", "dblclick"), key)).alias("pick"),
        F.max(F.when(F.col("action") == "click", key)).alias("click"))
    active = last.filter(F.col("brush").isNotNull()
                         & (F.col("pick").isNull() | (F.col("brush") > F.col("pick"))))
    active = active.select("session_id", F.col("brush.event_id").alias("event_id"))
    clicks = last.filter(F.col("click").isNotNull()).select(
        "session_id", F.col("click.event_id").alias("event_id"))
    brush_ev = events.join(active, ["session_id", "event_id"], "left_semi")
    click_ev = events.join(clicks, ["session_id", "event_id"], "left_semi")
    brush_rows = brushed(brush_ev, points).select(
        "session_id", F.lit("brush").alias("source"), "point_id", F.lit(None).cast("int").alias("rank"))
    click_rows = near(click_ev, points).select(
        "session_id", F.lit("click").alias("source"), "point_id", "rank")
    return brush_rows.unionByName(click_rows)


def selection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the rows of the table under the plot."""
    return table_rows(plot_events(spark, data_dir), plot_points(spark, data_dir))


def point_states(events: DataFrame, points: DataFrame, spread: int = 64) -> DataFrame:
    """Every session x every point of its plot, with selected, hovered and colour.

    The output is sessions x points per plot by definition, but only sessions x blocks of points
    travel: a plot's points are spread over blocks of about ``spread``, each session's selected points are gathered by
    block, and single points are unfolded last. So neither a large plot nor its sessions land in one task.
    """
    sizes = points.groupBy("plot_id").agg(F.ceil(F.count("*") / spread).alias("blocks"))
    in_block = F.pmod(F.xxhash64("point_id"), F.col("blocks")).alias("block")
    dealt = (points.join(sizes, "plot_id").groupBy("plot_id", in_block)
             .agg(F.collect_list(F.struct("point_id", "x", "y")).alias("points")))
    chosen = (selection(events, points).join(sizes, "plot_id").groupBy("session_id", "plot_id", in_block)
              .agg(F.collect_list("point_id").alias("chosen")))
    hov = hover(events, points).join(
        points.select("point_id", F.col("x").alias("hx"), F.col("y").alias("hy")), "point_id")
    sessions = (events.select("session_id", "plot_id").distinct()
                .join(hov.select("session_id", "hx", "hy"), "session_id", "left").join(sizes, "plot_id")
                .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks"))
    pairs = (sessions.join(chosen, ["session_id", "plot_id", "block"], "left").join(dealt, ["plot_id", "block"])
             .select("session_id", "plot_id", "hx", "hy", "chosen", F.inline("points")))
    hovered = F.coalesce((F.col("x") == F.col("hx")) & (F.col("y") == F.col("hy")), F.lit(False))
    selected = F.coalesce(F.array_contains("chosen", F.col("point_id")), F.lit(False))
    return pairs.select(
        "session_id", "plot_id", "point_id", selected.alias("selected"), hovered.alias("hovered"),
        F.when(hovered, "hover").when(selected, "selected").otherwise("default").alias("colour"))


def plot_point_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the display state of every point of its plot."""
    return point_states(plot_events(spark, data_dir, unique=False), plot_points(spark, data_dir))
