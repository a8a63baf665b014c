"""The panel and dimension loads driven by file arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans.panel import COUNTER_TABLES, PANEL_COLUMNS, HorizonMismatch, build_dimension, store_panel
from cumulus.session import store_path
from cumulus.sources.sinks import read_current, replace_table
from cumulus.sources.tables import read_table
from cumulus.sources.wide import POPULATION_IDS, read_wide
from cumulus.streaming.arrival import load_on_arrival

PANEL_INPUTS = tuple(COUNTER_TABLES.values())
DIMENSION_INPUTS = ("confirmed_wide", "population_wide")


def panel_on_arrival_job(spark: SparkSession, landing: str, target: str, state_dir: str, whole: bool = False) -> None:
    """Keep the stored panel at ``target`` current with the drops arriving in ``landing`` (``whole``: see :func:`load_on_arrival`)."""
    load_on_arrival(spark, landing, PANEL_INPUTS, state_dir,
                    lambda paths: store_panel(spark, {m: paths[t] for m, t in COUNTER_TABLES.items()}, target),
                    refusal=HorizonMismatch, whole=whole)


def dimension_on_arrival_job(spark: SparkSession, landing: str, lookups_dir: str, target: str,
                             state_dir: str, whole: bool = False) -> None:
    """Rebuild the stored dimension at ``target`` from each newest complete drop; country
    codes and name fixes are fixed lookups read from ``lookups_dir``."""
    codes = read_table(spark, lookups_dir, "country_codes")
    fixes = read_table(spark, lookups_dir, "name_fixes")

    def load(paths):
        dim = build_dimension(read_wide(spark, paths["confirmed_wide"]), codes, fixes,
                              read_wide(spark, paths["population_wide"], POPULATION_IDS))
        replace_table(dim, target)

    load_on_arrival(spark, landing, DIMENSION_INPUTS, state_dir, load, whole=whole)


def panel_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat ``data_dir`` as the landing folder (its tables are whole and form one drop)."""
    base = store_path(spark, "streams", "panel_on_arrival", data_dir)
    panel_on_arrival_job(spark, data_dir, f"{base}/panel", f"{base}/state", whole=True)
    return read_current(spark, f"{base}/panel").select(*PANEL_COLUMNS)


def dimension_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat ``data_dir`` as the landing folder of the dimension's input files, which are whole."""
    base = store_path(spark, "streams", "dimension_on_arrival", data_dir)
    dimension_on_arrival_job(spark, data_dir, data_dir, f"{base}/dimension", f"{base}/state", whole=True)
    return read_current(spark, f"{base}/dimension")
