"""Plan shapes that matter at scale, read from the executed physical plans."""

from __future__ import annotations

import pytest

from cumulus.plans import catalogue, dashboard, panel, plots, recommend


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast(spark, sf001):
    plan = executed_plan(panel.enrich_panel(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_date_filter_reaches_the_scan(spark, sf001):
    plan = executed_plan(dashboard.latest_snapshot(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "id#" in line]
    assert scans and all("DataFilters: [isnotnull(date" in s for s in scans)


@pytest.mark.parametrize("job", [plots.near_points, plots.box_select, plots.selection_state,
                                 plots.plot_point_states, recommend.recommend_songs])
def test_no_nested_loop_or_cartesian_joins(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [dashboard.global_kpis, dashboard.country_trend_changes,
                                 catalogue.feature_density, recommend.request_probes, plots.hover_state,
                                 ])
def test_no_python_in_the_jobs(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_panel_windows_stay_per_region(spark, sf001):
    plan = executed_plan(dashboard.region_daily_changes(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(province_state" in w for w in windows)
