"""Weekly region changes and single-country cards on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from cumulus.operators.series import sample_dates
from cumulus.plans.dashboard import cards_by_country, country_levels, daily_changes

MONDAY = dt.date(2020, 3, 2)


def test_weekly_changes(spark):
    values = [10, 25, None, 40, 36]
    rows = [(None, "A", 1.0, 2.0, MONDAY + dt.timedelta(7 * k), v, v, v) for k, v in enumerate(values)]
    rows.append((None, "A", 1.0, 2.0, MONDAY + dt.timedelta(1), 99, 99, 99))
    df = spark.createDataFrame(rows, "province_state string, country_region string, lat double, lon double, date date, "
                                     "confirmed long, deaths long, recovered long")
    got = daily_changes(sample_dates(df)).orderBy("date").collect()
    assert [r.new_confirmed for r in got] == [0, 15, 0, 0, -4]
    assert [round(r.pct_deaths, 9) for r in got] == [0, 150, 0, 0, -10]


def test_country_cards(spark):
    rows = [("A", None, 1.0, 2.0, MONDAY + dt.timedelta(7 * k), c, d, 1500, 1250000, "AAA")
            for k, (c, d) in enumerate([(100, 5), (1100, 20), (1900, 28), (2000, 30)])]
    df = spark.createDataFrame(rows, "country_region string, province_state string, lat double, lon double, date date, "
                                     "confirmed long, deaths long, recovered long, population long, code string")
    got = {r["mode"]: r for r in cards_by_country(country_levels(df)).collect()}
    full = got["cumulative"]
    assert (full.population_text, full.fatality_text, full.incidence_text, full.recovered_text) == ("1.25M", "1.5%", "160 cases", "1.5k people")
    assert (got["difference"].fatality_text, got["difference"].incidence_text) == ("1.5%", "80 cases")
