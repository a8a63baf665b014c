"""Work on large panels is dealt out by the number of rows, so that what one task sorts stays small."""

from __future__ import annotations

import datetime as dt

from cumulus.operators import series
from cumulus.plans import panel


def test_a_month_is_written_in_slices_of_regions(spark, monkeypatch):
    monkeypatch.setattr(panel, "REGIONS_TOGETHER", 2)
    rows = [(None if n % 2 else f"P{n}", "Alfa", float(n), None, n, None, 3 * n) for n in range(7)]
    schema = "province_state string, country_region string, lat double, lon double, d20210430 long, d20210501 long, d20210502 long"
    frames = {m: spark.createDataFrame(rows[k:], schema) for k, m in enumerate(panel.MEASURES)}
    monthly = panel.panel_by_month(frames)
    assert monthly.rdd.getNumPartitions() == 8  # 4 slices in 2 months
    got = monthly.collect()
    key = lambda r: [r[c] for c in panel.PANEL_COLUMNS[1:]]
    assert sorted(map(key, got), key=str) == sorted(map(key, panel.build_panel(frames).collect()), key=str)
    assert len({r.id for r in got}) == 21 and all(r.month == r.date.replace(day=1) for r in got)


def _panel(spark):
    return spark.createDataFrame(
        [(p, "Alfa", 1.0, 2.0, dt.date(2021, 5, d), d, d, r) for p in (None, "North") for d, r in enumerate((2, 5, 0, 0), 1)],
        "province_state string, country_region string, lat double, lon double, date date, confirmed long, deaths long, recovered long")


def _dealt(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "province_state" in line]


def test_repairs_deal_rows_out_once(spark, monkeypatch):
    from cumulus.plans.repairs import repaired

    monkeypatch.setattr(series, "ROWS_TOGETHER", 1)
    out = repaired(_panel(spark))
    assert len(_dealt(out)) == 1 and ", 8)" in _dealt(out)[0]
    assert [r.recovered for r in out.where("province_state is null").orderBy("date").collect()] == [2, 5, 5, 5]
