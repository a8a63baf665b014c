"""Dashboard analytics over the panel: headline KPIs, worldwide / continent / country
trends, country snapshots and comparisons.

Counters are cumulative, so "levels" are the counters themselves and "changes" are
differences between consecutive sampled dates. The latest date is always the table-wide
latest date (a scalar subquery), not each region's own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.text import format_decimal, format_grouped
from cumulus.operators.series import (WEEKLY, difference, percent_change, rate, sample_dates,
                                      trim_ends, zsum)
from cumulus.plans.panel import PANEL_COLUMNS, REGION, enriched_from_dir, stored_panel

METRICS = ("confirmed", "deaths", "incidence")


# ---------------------------------------------------------------- snapshots

def rows_at(panel: DataFrame, day=None) -> DataFrame:
    """Rows of one day; the table-wide latest date when ``day`` is None.

    A stored panel also filters on its ``month``, so only that month's files are opened.
    """
    at = panel.select(F.max("date")).scalar() if day is None else F.lit(day).cast("date")
    if "month" in panel.columns:
        panel = panel.filter(F.col("month") == F.trunc(at, "month"))
    return panel.filter(F.col("date") == at)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows at the table-wide latest date."""
    return rows_at(stored_panel(spark, data_dir)).select(*PANEL_COLUMNS)


def countries_at(panel: DataFrame, day=None, how: str = "max") -> DataFrame:
    """One row per country of ``panel`` on ``day``: each measure's max (largest province) or sum."""
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    agg = F.max if how == "max" else F.sum
    return rows_at(panel, day).groupBy("country_region").agg(
        *[F.coalesce(agg(m), F.lit(0)).cast("bigint").alias(m)
          for m in ("confirmed", "deaths", "recovered")])


def country_snapshot(spark: SparkSession, data_dir: str, day=None, how: str = "max") -> DataFrame:
    """One row per country of the stored panel on ``day``, by default its latest."""
    return countries_at(stored_panel(spark, data_dir), day, how)


def panel_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control defaults: first/latest date, number of dates and countries, display text."""
    panel = stored_panel(spark, data_dir)
    out = panel.agg(F.min("date").alias("first_date"), F.max("date").alias("latest_date"),
                    F.count_distinct("date").alias("n_dates"),
                    F.count_distinct("country_region").alias("n_countries"))
    return out.select("first_date", "latest_date", "n_dates", "n_countries",
                      F.date_format("latest_date", "yyyy-MM-dd").alias("latest_iso"),
                      F.date_format("latest_date", "MM/dd/yyyy").alias("latest_us"))


# ---------------------------------------------------------------- headline figures

def _most_fatal(deaths: str, name: str = "country_region"):
    """Name of the row with most deaths; NULL deaths lose; ties to the smallest name."""
    key = F.struct(F.col(deaths).isNull().alias("n"), (-F.col(deaths)).alias("d"),
                   F.col(name).alias("c"))
    return F.min(key).getField("c")


def kpis(enriched: DataFrame, corrected: bool = False) -> DataFrame:
    """Headline KPI row at the table-wide latest date.

    Default form: recovered is the sum over countries of each country's largest row,
    population is counted once per province row, and the most fatal country is the single
    row with most deaths. ``corrected`` totals provinces first and counts each country's
    population once.
    """
    latest = rows_at(enriched)
    if not corrected:
        peaks = enriched.groupBy("country_region").agg(F.max("recovered").alias("peak"))
        base = latest
    else:
        per_day = (enriched.groupBy("country_region", "date")
                   .agg(F.sum(F.coalesce("recovered", F.lit(0))).alias("rec")))
        peaks = per_day.groupBy("country_region").agg(F.max("rec").alias("peak"))
        base = latest.groupBy("country_region").agg(
            zsum("confirmed").alias("confirmed"), zsum("deaths").alias("deaths"),
            F.coalesce(F.max("population"), F.lit(0)).alias("population"))
    # In the default form ``base`` holds province rows, in the corrected form country rows:
    # the same sums then count population per province row or once per country, and the
    # most fatal "row" is a province or a country total.
    recovered_total = peaks.select(zsum("peak")).scalar()
    row = base.agg(zsum("confirmed").alias("total_confirmed"),
                   zsum("deaths").alias("total_deaths"),
                   zsum("population").alias("pop"), _most_fatal("deaths").alias("most_fatal_country"))
    row = row.withColumn("recovered_total", recovered_total.cast("bigint"))
    return row.select(
        "total_confirmed", "total_deaths",
        rate("total_deaths", "total_confirmed", 100).alias("fatality_pct"),
        "recovered_total",
        rate("recovered_total", "total_confirmed", 100).alias("recovery_pct"),
        rate("total_confirmed", "pop", 100000).alias("incidence"),
        "most_fatal_country")


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs at the latest date (largest-province and per-row population forms)."""
    return kpis(enriched_from_dir(spark, data_dir))


def global_kpis_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs with provinces totalled and each population counted once."""
    return kpis(enriched_from_dir(spark, data_dir), corrected=True)


def metric_cards(kpi_row: DataFrame) -> DataFrame:
    """The KPI row as the metric cards print it (half-even rounding of the exact double)."""
    millions = lambda c: F.col(c).cast("double") / F.lit(1e6)
    return kpi_row.select(
        F.concat(format_grouped(millions("total_confirmed"), 0), F.lit("M")).alias("cases_text"),
        F.concat(format_grouped(millions("total_deaths"), 1), F.lit("M")).alias("deaths_text"),
        F.concat(format_decimal(F.col("fatality_pct"), 2), F.lit("%")).alias("fatality_text"),
        F.concat(format_decimal(F.col("recovery_pct"), 2), F.lit("%")).alias("recovery_text"),
        F.concat(format_decimal(F.col("incidence"), 0), F.lit(" cases")).alias("incidence_text"),
        "most_fatal_country")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs as printed text."""
    return metric_cards(global_kpis(spark, data_dir))


# ---------------------------------------------------------------- worldwide trend

def global_levels(panel: DataFrame, freq: str = WEEKLY) -> DataFrame:
    """Worldwide cumulative cases and deaths per sampled date (NULL as 0)."""
    per_date = panel.groupBy("date").agg(zsum("confirmed").alias("confirmed"),
                                         zsum("deaths").alias("deaths"))
    return sample_dates(per_date, freq)


def global_changes(levels: DataFrame) -> DataFrame:
    """Increments between sampled dates, latest date dropped, then % change of increments.

    The window has no partition: its input is one row per date.
    """
    diffs = levels.select("date", *[difference(m).alias(f"{m}_diff") for m in ("confirmed", "deaths")])
    trimmed = trim_ends(diffs, first=False, last=True)
    return trimmed.select(
        "date",
        F.col("confirmed_diff").cast("bigint").alias("confirmed_diff"),
        percent_change("confirmed_diff").alias("confirmed_pct"),
        F.col("deaths_diff").cast("bigint").alias("deaths_diff"),
        percent_change("deaths_diff").alias("deaths_pct"))


def global_trend_levels(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Worldwide cumulative cases and deaths per sampled date."""
    return global_levels(stored_panel(spark, data_dir), freq)


def global_trend_changes(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Worldwide increments between sampled dates and their % change."""
    return global_changes(global_levels(stored_panel(spark, data_dir), freq))


# ---------------------------------------------------------------- continents

def continent_levels(enriched: DataFrame, freq: str = WEEKLY) -> DataFrame:
    """Per continent and sampled date: sums (NULL as 0) and incidence per 100,000.

    NULL and Unknown continents are left out; population is counted once per province row.
    """
    known = enriched.filter(F.col("continent").isNotNull() & (F.col("continent") != "Unknown"))
    sums = sample_dates(known, freq).groupBy("continent", "date").agg(
        *[zsum(m).alias(m) for m in ("confirmed", "deaths", "recovered", "population")])
    return sums.withColumn("incidence", rate("confirmed", "population", 100000))


def continent_changes(levels: DataFrame, metric: str = "confirmed") -> DataFrame:
    """Per continent: increments of ``metric``, the table's first sampled date dropped,
    then % change of the level (not of the increment). Nothing crosses continents."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    lv = levels.select("continent", "date", F.col(metric).cast("double").alias("level"))
    diffs = lv.withColumn("difference", difference("level", ["continent"]).cast("double"))
    trimmed = trim_ends(diffs, first=True, last=False)
    return trimmed.select("continent", "date", "level", "difference",
                          percent_change("level", ["continent"]).alias("perc_change"))


def continent_trend_levels(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Per-continent sums and incidence per sampled date."""
    return continent_levels(enriched_from_dir(spark, data_dir), freq)


def continent_trend_changes(spark: SparkSession, data_dir: str, freq: str = WEEKLY,
                            metric: str = "confirmed") -> DataFrame:
    """Per-continent increments of a metric and % change of its level."""
    return continent_changes(continent_levels(enriched_from_dir(spark, data_dir), freq), metric)


def continent_peaks(spark: SparkSession, data_dir: str, metric: str = "confirmed",
                    mode: str = "cumulative", freq: str = WEEKLY) -> DataFrame:
    """Continents ranked by the highest level of ``metric`` in the sampled series."""
    levels = continent_levels(enriched_from_dir(spark, data_dir), freq)
    if mode == "difference":
        rows = continent_changes(levels, metric)
    elif mode == "cumulative":
        rows = levels.select("continent", F.col(metric).cast("double").alias("level"))
    else:
        raise ValueError("mode must be 'cumulative' or 'difference'")
    peaks = rows.groupBy("continent").agg(F.max("level").alias("peak"))
    order = Window.orderBy(F.desc_nulls_last("peak"), F.asc("continent"))
    return peaks.select("continent", "peak", F.row_number().over(order).cast("int").alias("rank"))


# ---------------------------------------------------------------- countries

def country_levels(enriched: DataFrame, freq: str = WEEKLY) -> DataFrame:
    """Province-level rows on sampled dates with incidence per 100,000 of the row."""
    rows = sample_dates(enriched, freq)
    return rows.select("country_region", "province_state", "lat", "lon", "date",
                       "confirmed", "deaths", "recovered", "population", "code",
                       rate("confirmed", "population", 100000).alias("incidence"))


def _changes(df: DataFrame, keys: Sequence[str], metrics=METRICS) -> DataFrame:
    out = df
    for m in metrics:
        out = out.withColumn(f"{m}_diff", difference(m, keys))
    for m in metrics:
        out = out.withColumn(f"{m}_pct", percent_change(f"{m}_diff", keys))
    casts = {"confirmed_diff": "bigint", "deaths_diff": "bigint", "incidence_diff": "double"}
    return out.withColumns({c: F.col(c).cast(t) for c, t in casts.items()})


def country_changes(levels: DataFrame) -> DataFrame:
    """Per region: increments and % change of increments of cases, deaths and incidence;
    then each country's first and last sampled dates (over all its provinces) dropped."""
    changed = _changes(levels, REGION)
    trimmed = trim_ends(changed, ["country_region"], first=True, last=True)
    return trimmed.select("country_region", "province_state", "lat", "lon", "date",
                          *[f"{m}_{k}" for m in METRICS for k in ("diff", "pct")])


def country_trend_levels(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Province-level rows on sampled dates with incidence."""
    return country_levels(enriched_from_dir(spark, data_dir), freq)


def country_trend_changes(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Per-region increments and % changes, country end dates dropped."""
    return country_changes(country_levels(enriched_from_dir(spark, data_dir), freq))


def country_kpis(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Per country: maxima over its sampled province rows (the largest province)."""
    levels = country_levels(enriched_from_dir(spark, data_dir), freq)
    agg = levels.groupBy("country_region").agg(
        F.max("population").alias("population"), F.max("confirmed").alias("max_confirmed"),
        F.max("deaths").alias("max_deaths"), F.max("recovered").alias("recovered"))
    return agg.select("country_region", "population", "max_confirmed", "max_deaths", "recovered",
                      rate("max_deaths", "max_confirmed", 100).alias("fatality_pct"),
                      rate("max_confirmed", "population", 100000).alias("incidence"))


def cards_by_country(levels: DataFrame) -> DataFrame:
    """The single-country metric cards of every country from its province rows on sampled dates.

    Mode ``cumulative`` takes maxima of the levels; mode ``difference`` takes those of the increments
    between sampled dates, without the country's first and last one.
    """
    steps = trim_ends(_changes(levels, REGION), ["country_region"], first=True, last=True)
    columns = ["country_region", "population", "recovered"]
    rows = levels.select(F.lit("cumulative").alias("mode"), *columns, "confirmed", "deaths").unionByName(
        steps.select(F.lit("difference").alias("mode"), *columns, F.col("confirmed_diff").alias("confirmed"),
                     F.col("deaths_diff").alias("deaths")))
    top = rows.groupBy("country_region", "mode").agg(
        *[F.max(c).cast("double").alias(c) for c in ("population", "recovered", "confirmed", "deaths")])
    top = top.select("country_region", "mode", "population", "recovered",
                     (F.try_divide("deaths", "confirmed") * 100).alias("fatality_pct"),
                     (F.try_divide("confirmed", "population") * 100000).alias("incidence"))
    return top.select(
        "country_region", "mode", "fatality_pct", "incidence",
        F.concat(format_decimal(F.col("population") / 1e6, 2), F.lit("M")).alias("population_text"),
        F.concat(format_decimal(F.col("fatality_pct"), 1), F.lit("%")).alias("fatality_text"),
        F.concat(format_decimal(F.col("incidence"), 0), F.lit(" cases")).alias("incidence_text"),
        F.concat(format_decimal(F.col("recovered") / 1000, 1), F.lit("k people")).alias("recovered_text"))


def country_cards(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Metric cards of every country, in cumulative and in difference mode."""
    return cards_by_country(country_levels(enriched_from_dir(spark, data_dir), freq))


def country_totals_changes(enriched: DataFrame, freq: str = WEEKLY) -> DataFrame:
    """Corrected single-country view: provinces totalled per country and date first."""
    totals = enriched.groupBy("country_region", "date").agg(
        zsum("confirmed").alias("confirmed"), zsum("deaths").alias("deaths"),
        zsum("population").alias("population"))
    totals = sample_dates(totals, freq).withColumn(
        "incidence", rate("confirmed", "population", 100000))
    changed = _changes(totals, ["country_region"])
    trimmed = trim_ends(changed, ["country_region"], first=True, last=True)
    return trimmed.select("country_region", "date",
                          *[f"{m}_{k}" for m in METRICS for k in ("diff", "pct")])


def country_trend_totals(spark: SparkSession, data_dir: str, freq: str = WEEKLY) -> DataFrame:
    """Province-totalled country increments and % changes."""
    return country_totals_changes(enriched_from_dir(spark, data_dir), freq)


def series_by_country(enriched: DataFrame) -> DataFrame:
    """Per country, date and code (a NULL code is its own group): sums, NULL as 0."""
    return enriched.groupBy("country_region", "date", "code").agg(
        zsum("confirmed").alias("confirmed"), zsum("deaths").alias("deaths"),
        zsum("population").alias("population"))


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, date and code: summed cases, deaths and population."""
    return series_by_country(enriched_from_dir(spark, data_dir))


def top_latest(series: DataFrame, k: int = 10) -> DataFrame:
    """The k country rows with most cases at the latest date (sort + limit, then rank)."""
    order = [F.desc("confirmed"), F.asc("country_region"), F.asc_nulls_last("code")]
    top = rows_at(series).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country_region", "code", "confirmed")


def top_countries_latest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k countries with most cases at the latest date."""
    return top_latest(series_by_country(enriched_from_dir(spark, data_dir)), k)


def compare(enriched: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Infection, fatality and recovery rates and weighted shares of up to ten countries."""
    series = series_by_country(enriched)
    latest = rows_at(series)
    if countries is None:
        chosen = top_latest(series, 10).select("country_region").distinct()
        latest = latest.join(chosen, "country_region", "left_semi")
    else:
        latest = latest.filter(F.col("country_region").isin(list(countries)[:10]))
    peaks = enriched.groupBy("country_region").agg(F.max("recovered").alias("recovered"))
    rows = latest.join(peaks, "country_region", "left").withColumn(
        "recovered", F.coalesce("recovered", F.lit(0)).cast("bigint"))
    i = rate("confirmed", "population", 1)
    f = rate("deaths", "confirmed", 1)
    r = rate("recovered", "confirmed", 1)
    total = i * 100 + f * 100 + r * 10
    return rows.select(
        "country_region", "code", "confirmed", "deaths", "population", "recovered",
        (i * 100).alias("infection_pct"), (f * 100).alias("fatality_pct"),
        (r * 100).alias("recovery_pct"),
        F.try_divide(i * 100, total).alias("infection_share"),
        F.try_divide(f * 100, total).alias("fatality_share"),
        F.try_divide(r * 10, total).alias("recovery_share"))


def compare_countries(spark: SparkSession, data_dir: str,
                      countries: Sequence[str] | None = None) -> DataFrame:
    """Rates and weighted shares of up to ten countries at the latest date."""
    return compare(enriched_from_dir(spark, data_dir), countries)


# ---------------------------------------------------------------- region changes

def daily_changes(panel: DataFrame) -> DataFrame:
    """Daily new values and % changes of every region (NULL region keys equal)."""
    out = panel.select(*REGION, "date", "confirmed", "deaths", "recovered")
    cols = {}
    for m in ("confirmed", "deaths", "recovered"):
        cols[f"new_{m}"] = difference(m, REGION).cast("bigint")
        cols[f"pct_{m}"] = percent_change(m, REGION)
    out = out.withColumns(cols)
    return out.select(*REGION, "date", *[f"new_{m}" for m in ("confirmed", "deaths", "recovered")],
                      *[f"pct_{m}" for m in ("confirmed", "deaths", "recovered")])


def region_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new values and % changes of every region."""
    return daily_changes(stored_panel(spark, data_dir))


def region_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New values and % changes of every region from one Monday to the next."""
    return daily_changes(sample_dates(stored_panel(spark, data_dir)))


def country_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries a user can pick: every distinct country_region of the panel with its
    dimension code and continent (NULL when the dimension lacks the name)."""
    enriched = enriched_from_dir(spark, data_dir)
    return enriched.select("country_region", "code", "continent").distinct()
