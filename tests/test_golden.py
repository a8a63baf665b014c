"""Small worked cases, built in the test, for the epidemic panel and its views.

The panel: three days (the middle one a Monday). Two NULL-province countries, one of them
without coordinates and absent from the recovered file; one country with two provinces,
one of whose confirmed rows is repeated verbatim. All names are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.operators.series import DAILY
from cumulus.plans import dashboard, panel

DAYS = ["d20200126", "d20200127", "d20200128"]
IDS = "province_state string, country_region string, lat double, lon double"
SCHEMA = IDS + ", " + ", ".join(f"{d} bigint" for d in DAYS)

CONFIRMED = [(None, "Alfa, South", 1.0, 1.0, 10, 20, 40), ("North", "Beta", 2.0, 2.0, 5, 10, 30),
             ("North", "Beta", 2.0, 2.0, 5, 10, 30), ("West", "Beta", 3.0, 3.0, 0, 10, 20),
             (None, "Ship", None, None, 10, 10, 10)]
DEATHS = [(None, "Alfa, South", 1.0, 1.0, 0, 1, 5), ("North", "Beta", 2.0, 2.0, 0, 2, 4),
          ("West", "Beta", 3.0, 3.0, 0, 1, 3), (None, "Ship", None, None, 0, 0, 0)]
RECOVERED = [(None, "Alfa, South", 1.0, 1.0, 2, 8, 0), ("North", "Beta", 2.0, 2.0, 1, 3, 6),
             ("West", "Beta", 3.0, 3.0, 0, 4, 5), ("East", "Gamma", 9.0, 9.0, 1, 1, 1)]
DIM = [("A1", "Alfa, South", "Asia", 1000), ("B2", "Beta", "Europe", 2000), ("UNKNOWN", "Ship", "Unknown", 0)]
LAST = dt.date(2020, 1, 28)


@pytest.fixture(scope="module")
def frames(spark):
    return {"confirmed": spark.createDataFrame(CONFIRMED, SCHEMA),
            "deaths": spark.createDataFrame(DEATHS, SCHEMA),
            "recovered": spark.createDataFrame(RECOVERED, SCHEMA)}


@pytest.fixture(scope="module")
def pan(frames):
    return panel.build_panel(frames).cache()


@pytest.fixture(scope="module")
def enriched(spark, pan):
    dim = spark.createDataFrame(DIM, "code string, name string, continent string, population bigint")
    return panel.enrich(pan, dim).cache()


def test_panel_rows(pan):
    rows = pan.collect()
    assert len(rows) == 12
    assert all(r.deaths is not None for r in rows)
    assert sorted(r.date.day for r in rows if r.recovered is None) == [26, 27, 28]
    assert {r.country_region for r in rows if r.recovered is None} == {"Ship"}
    assert len({r.id for r in rows}) == 12


def test_horizon_mismatch_writes_nothing(spark, frames, scratch):
    short = frames["deaths"].drop("d20200128")
    with pytest.raises(panel.HorizonMismatch):
        panel.require_same_horizon({**frames, "deaths": short})
    report = panel.horizon_report(spark, {**frames, "deaths": short}).collect()
    assert {r.aligned for r in report} == {False}


def test_global_levels(pan):
    rows = sorted(dashboard.global_levels(pan, DAILY).collect())
    assert [r.confirmed for r in rows] == [25, 50, 100]


def test_continent_levels(enriched):
    rows = dashboard.continent_levels(enriched, DAILY).collect()
    assert {r.continent for r in rows} == {"Asia", "Europe"}
    europe = [r for r in rows if r.continent == "Europe" and r.date == LAST][0]
    assert (europe.confirmed, europe.population, europe.incidence) == (50, 4000, 1250.0)


def test_kpis_default_and_corrected(enriched):
    k = dashboard.kpis(enriched).first()
    assert (k.total_confirmed, k.total_deaths, k.recovered_total) == (100, 12, 14)
    assert k.fatality_pct == pytest.approx(12.0) and k.recovery_pct == pytest.approx(14.0)
    assert k.incidence == pytest.approx(2000.0) and k.most_fatal_country == "Alfa, South"
    c = dashboard.kpis(enriched, corrected=True).first()
    assert c.recovered_total == 19 and c.incidence == pytest.approx(100000 * 100 / 3000)
    assert c.most_fatal_country == "Beta"



def test_country_snapshot_max_and_sum(pan):
    def rows(**how):
        return {r[0]: tuple(r)[1:] for r in dashboard.countries_at(pan, **how).collect()}

    alone = {"Alfa, South": (40, 5, 0), "Ship": (10, 0, 0)}  # countries of one region
    assert rows() == alone | {"Beta": (30, 4, 6)}
    assert rows(how="sum") == alone | {"Beta": (50, 7, 11)}
    assert rows(day=dt.date(2020, 1, 26))["Beta"] == (5, 0, 1)
    with pytest.raises(ValueError):
        dashboard.countries_at(pan, how="mean")


def test_trend_shapes(spark):
    days = [dt.date(2020, 3, d) for d in (2, 3, 4, 5, 6)]
    levels = spark.createDataFrame([(d, v, v) for d, v in zip(days, [10, 20, 50, 50, 80])],
                                   "date date, confirmed bigint, deaths bigint")
    g = sorted(dashboard.global_changes(levels).collect())
    assert [r.confirmed_diff for r in g] == [0, 10, 30, 0]
    assert [r.confirmed_pct for r in g] == [0.0, 0.0, 200.0, -100.0]
    cont = levels.select(F.lit("Europe").alias("continent"), "date", "confirmed", "deaths",
                         F.lit(1.0).alias("incidence"))
    c = sorted(dashboard.continent_changes(cont).collect(), key=lambda r: r.date)
    assert [r.difference for r in c] == [10, 30, 0, 30]
    assert [r.perc_change for r in c] == pytest.approx([0.0, 150.0, 0.0, 60.0])
    region = levels.select(F.lit("C").alias("country_region"), F.lit(None).cast("string").alias("province_state"),
                           F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"), "date", "confirmed", "deaths",
                           F.lit(1.0).alias("incidence"))
    w = sorted(dashboard.country_changes(region).collect(), key=lambda r: r.date)
    assert [r.confirmed_diff for r in w] == [10, 30, 0]
    assert [r.confirmed_pct for r in w] == [0.0, 200.0, -100.0]


def test_compare_weighted_shares(spark):
    rows = [("Delta", dt.date(2020, 3, 2), None, 0.0, 0.0, 40, 5, 8, "Asia", 1000, "D4")]
    enriched = spark.createDataFrame(rows, "country_region string, date date, province_state string, lat double, "
                                           "lon double, confirmed bigint, deaths bigint, recovered bigint, "
                                           "continent string, population bigint, code string")
    r = dashboard.compare(enriched).first()
    assert (r.infection_pct, r.fatality_pct, r.recovery_pct) == pytest.approx((4.0, 12.5, 20.0))
    assert r.infection_share + r.fatality_share + r.recovery_share == pytest.approx(1.0)
    assert r.infection_share == pytest.approx(4 / 18.5)
