"""Selection and hover state kept current while plot events arrive, late or twice.

Each micro-batch resolves its own events against the static points with the batch
operators (near points, coincident picks, brushed rectangles) and keeps, per key, only
its latest effect by (ts, event_id). The state is the maximum of those rows: order-free and
idempotent, so arrival order, batching, redelivered events and a replayed batch all give the
same state as the batch job. That also drops the copies of an event, in one batch or several: no shuffle of all
events by their id is needed. Every run merges its batches into the stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.spatial import index_points
from cumulus.plans.plots import hover, latest_hovers, plot_points, selection_effects
from cumulus.session import store_path
from cumulus.streaming.common import KeptState, run_to_end, table_stream

EFFECT_SCHEMA = ("session_id bigint, point_id bigint, plot_id bigint, ts timestamp, "
                 "event_id bigint, selects boolean")
HOVER_SCHEMA = ("session_id bigint, plot_id bigint, hover_event_id bigint, hover_x double, "
                "hover_y double, point_id bigint, distance double, ts timestamp")


def _latest_effects(effects: DataFrame) -> DataFrame:
    last = effects.groupBy("session_id", "point_id").agg(
        F.max(F.struct("ts", "event_id", "selects", "plot_id")).alias("m"))
    return last.select("session_id", "point_id", "m.plot_id", "m.ts", "m.event_id", "m.selects")


def _latest_hovers(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("session_id").agg(F.max(F.struct(
        "ts", "hover_event_id", "plot_id", "hover_x", "hover_y", "point_id", "distance")).alias("m"))
    return last.select("session_id", "m.plot_id", "m.hover_event_id", "m.hover_x", "m.hover_y", "m.point_id", "m.distance", "m.ts")


def selection_state_stream(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Selection state kept current over a stream of plot events."""
    base = store_path(spark, "streams", "selection_state", data_dir)
    points = plot_points(spark, data_dir)
    indexed = index_points(points)
    state = KeptState(spark, base, EFFECT_SCHEMA, _latest_effects)
    events = table_stream(spark, data_dir, "plot_events", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.add(selection_effects(batch, points, indexed), batch_id)

    run_to_end(events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint"))
    return state.merged().where("selects").select("session_id", "plot_id", "point_id", F.col("ts").alias("selected_at"))


def hover_state_stream(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Hover highlight kept current over a stream of plot events."""
    base = store_path(spark, "streams", "hover_state", data_dir)
    points = plot_points(spark, data_dir)
    state = KeptState(spark, base, HOVER_SCHEMA, _latest_hovers)
    events = table_stream(spark, data_dir, "plot_events", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ts = latest_hovers(batch).select(F.col("event_id").alias("hover_event_id"), "ts")
        state.add(hover(batch, points).join(ts, "hover_event_id"), batch_id)

    run_to_end(events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint"))
    return state.merged().drop("ts")
