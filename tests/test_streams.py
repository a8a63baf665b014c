"""Streams equal their batch jobs however the input is split into batches, also when the
stream is stopped midway and restarted on more input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus.plans import panel, plots, recommend
from cumulus.sources.tables import read_table
from cumulus.streaming import loads
from cumulus.streaming import plots as plot_streams
from cumulus.streaming import recommend as recommend_stream
from cumulus.streaming.common import KeptState, read_batches
from tests.compare import assert_same_rows, spark_rows

STATIC = ("plot_points", "songs", "country_codes", "name_fixes")


def _split_copy(spark, src_dir, table, parts, first_only=None):
    """Copy ``table`` into a new folder as ``parts`` files (rows in a stable order); with
    ``first_only`` write only that many files now and return a function adding the rest."""
    dst = tempfile.mkdtemp(prefix="cumulus-stream-")
    for name in STATIC:
        if os.path.exists(os.path.join(src_dir, f"{name}.parquet")):
            read_table(spark, src_dir, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    df = read_table(spark, src_dir, table)
    order = [c for c in ("received_at", "event_id", "call_id", "request_id") if c in df.columns]
    ranked = df.orderBy(*order).coalesce(1).collect()
    chunk = max(1, (len(ranked) + parts - 1) // parts)
    pieces = [ranked[i:i + chunk] for i in range(0, len(ranked), chunk)]
    target = os.path.join(dst, f"{table}.parquet")

    def write(batch):
        for rows in batch:
            spark.createDataFrame(rows, df.schema).coalesce(1).write.mode("append").parquet(target)

    if first_only is None:
        write(pieces)
        return dst, None
    write(pieces[:first_only])
    return dst, lambda: write(pieces[first_only:])


def _same(stream_df, batch_df, label):
    cols = [c for c in batch_df.columns if c != "id"]
    assert_same_rows(spark_rows(stream_df, cols), spark_rows(batch_df, cols), cols, label=label)


def test_recommend_stream_equals_batch(spark, sf001):
    src, _ = _split_copy(spark, sf001, "song_requests", 3)
    out = recommend_stream.recommend_songs_stream(spark, src, max_files_per_trigger=1)
    _same(out, recommend.recommend_songs(spark, sf001), "recommend")


@pytest.mark.parametrize("job,batch", [
    (plot_streams.selection_state_stream, plots.selection_state),
    (plot_streams.hover_state_stream, plots.hover_state),
])
def test_plot_state_streams_equal_batch_with_restart(spark, sf001, job, batch):
    src, rest = _split_copy(spark, sf001, "plot_events", 5, first_only=2)
    job(spark, src, max_files_per_trigger=1)
    rest()
    out = job(spark, src, max_files_per_trigger=1)
    _same(out, batch(spark, sf001), job.__name__)


def test_state_is_merged_and_replays_change_nothing(spark, tmp_path):
    largest = lambda df: df.groupBy("key").agg(F.max("value").alias("value"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "key string, value long")
    kept = lambda: KeptState(spark, str(tmp_path), "key string, value long", largest)
    read = lambda df: {r.key: r.value for r in df.collect()}
    state = kept()
    assert read(state.merged()) == {}
    state = kept()
    state.add(rows(("a", 1), ("a", 3), ("b", 2)), 0)
    state.add(rows(("a", 2), ("c", 1)), 1)
    assert read(state.merged()) == {"a": 3, "b": 2, "c": 1}
    stopped = kept()
    stopped.add(rows(("b", 5)), 2)  # the run ends before it merges
    state = kept()
    state.add(rows(("b", 5)), 2)
    state.add(rows(("a", 3)), 1)  # a batch of the first run again
    merged = state.merged()
    assert read(merged) == {"a": 3, "b": 5, "c": 1}
    state = kept()
    assert read(state.merged()) == {"a": 3, "b": 5, "c": 1}
    assert state.merged().inputFiles() == merged.inputFiles()  # nothing new, nothing written
    state.add(rows(("d", 1)), 3)
    found = read_batches(spark, state.batches, "key string, value long")
    assert read(found) == {"d": 1}  # what the next merge reads beside the state


def test_panel_and_dimension_on_arrival_equal_loads(spark, sf001):
    _same(loads.panel_on_arrival(spark, sf001), panel.panel_from_dir(spark, sf001), "panel")
    _same(loads.dimension_on_arrival(spark, sf001), panel.dimension_from_dir(spark, sf001), "dimension")


def test_plot_events_reach_the_selection_unshuffled(spark, sf0001, monkeypatch):
    plans, effects = [], plot_streams.selection_effects

    def seen(events, *points):
        plans.append(events._jdf.queryExecution().optimizedPlan().toString())
        return effects(events, *points)

    monkeypatch.setattr(plot_streams, "selection_effects", seen)
    src, _ = _split_copy(spark, sf0001, "plot_events", 1)
    _same(plot_streams.selection_state_stream(spark, src), plots.selection_state(spark, sf0001), "selection")
    assert plans and not any("Aggregate" in plan for plan in plans)
