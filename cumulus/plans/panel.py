"""The epidemic panel: three wide cumulative counter files become one long fact table
(one row per region and day), a country dimension resolves feed names to codes,
continents and populations, and the enriched panel joins the two.

Regions are (province_state, country_region, lat, lon) with NULL equal to NULL; a NULL
province means the whole country.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.reshape import counters_by_month, counters_to_panel, days_of_months, fix_set, surrogate_key
from cumulus.session import store_path
from cumulus.sources.sinks import derived_table, fingerprint, load_history, read_current, replace_table
from cumulus.sources.tables import read_table, table_path
from cumulus.sources.wide import POPULATION_IDS, day_columns, read_wide, year_column

REGION = ["province_state", "country_region", "lat", "lon"]
MEASURES = ["confirmed", "deaths", "recovered"]
COUNTER_TABLES = {"confirmed": "confirmed_wide", "deaths": "deaths_wide",
                  "recovered": "recovered_wide"}
PANEL_COLUMNS = ["id", *REGION, "date", *MEASURES]

# Continent names of the two-letter continent codes in the country-code lookup.
CONTINENT_NAMES = {"AF": "Africa", "AN": "Antarctica", "AS": "Asia", "EU": "Europe",
                   "NA": "North America", "OC": "Oceania", "SA": "South America"}


class HorizonMismatch(ValueError):
    """The counter files do not end on the same day; nothing is written."""


# ---------------------------------------------------------------- reading and checks

def counter_paths(data_dir: str) -> dict[str, str]:
    """Paths of the three counter files of ``data_dir``."""
    return {m: table_path(data_dir, t) for m, t in COUNTER_TABLES.items()}


def read_counters(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read each counter file with a schema built from its own header."""
    return {m: read_wide(spark, p) for m, p in paths.items()}


def horizon_report(spark: SparkSession, frames: Mapping[str, DataFrame],
                   sources: Mapping[str, str] | None = None) -> DataFrame:
    """First and latest day of each file's header and whether all end on the same day.

    Built from the headers alone: the check needs no pass over the data, so it can run
    before any work is scheduled.
    """
    rows = []
    for measure, df in frames.items():
        days = day_columns(df)
        first = days[0][1] if days else None
        last = days[-1][1] if days else None
        rows.append(((sources or {}).get(measure, measure), first, last))
    lasts = {r[2] for r in rows}
    aligned = len(lasts) == 1 and None not in lasts
    return spark.createDataFrame(
        [(s, f, la, aligned) for s, f, la in rows],
        "source string, first_date date, last_date date, aligned boolean")


def require_same_horizon(frames: Mapping[str, DataFrame]) -> None:
    """Raise :class:`HorizonMismatch` unless all headers end on the same day."""
    lasts = {m: (day_columns(df)[-1][1] if day_columns(df) else None) for m, df in frames.items()}
    if len(set(lasts.values())) != 1 or None in lasts.values():
        raise HorizonMismatch(f"counter files end on different days: {lasts}")


def check_same_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report on the three counter files of ``data_dir``."""
    return horizon_report(spark, read_counters(spark, counter_paths(data_dir)), COUNTER_TABLES)


# ---------------------------------------------------------------- panel

def build_panel(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The long panel of three wide counter frames, with a surrogate ``id``."""
    panel = counters_to_panel({m: frames[m] for m in MEASURES}, REGION, base="confirmed")
    return surrogate_key(panel).select(*PANEL_COLUMNS)


def panel_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of the counter files in ``data_dir`` (checked, not stored)."""
    frames = read_counters(spark, counter_paths(data_dir))
    require_same_horizon(frames)
    return build_panel(frames)


# The stored panel has one folder per month, so a reader of one day opens that month's files only.
PARTITIONS = ["month"]


# At most about 500,000 rows of a month are sorted and written together.
REGIONS_TOGETHER = 1 << 14


def panel_by_month(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The panel of :func:`build_panel` with the month folder of each row, ready to be written.

    Regions come together by month before their days become rows, so names and coordinates travel once a month.
    A month is dealt out in slices of regions: what a task sorts fits in its memory, however well it
    compresses, and a month has as many files as its size asks for. A region's days stay side by side in them.
    """
    months = counters_by_month({m: frames[m] for m in MEASURES}, REGION, base="confirmed")
    slices = max(1, math.ceil(frames["confirmed"].count() / REGIONS_TOGETHER))
    folders = len({day.replace(day=1) for _, day in day_columns(frames["confirmed"])})
    dealt = months.repartition(slices * folders, "month", F.pmod(F.xxhash64(*REGION), F.lit(slices)))
    return surrogate_key(days_of_months(dealt, REGION, MEASURES)).select(*PANEL_COLUMNS, "month")


def store_panel(spark: SparkSession, paths: Mapping[str, str], target: str) -> int:
    """Load job: check horizons, build the panel, replace ``target``; return rows written.

    A failed check raises before anything is written, so the stored panel stays as it was.
    The commit records a fingerprint of the input files, so readers of the stored panel
    know which inputs it reflects.
    """
    frames = read_counters(spark, paths)
    require_same_horizon(frames)
    return replace_table(panel_by_month(frames), target, partition_by=PARTITIONS,
                         source=fingerprint(spark, list(paths.values())))


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of ``data_dir`` as a stored table with its ``month``, built once per version of
    its files.

    Dashboard jobs read this instead of re-running the unpivot and merge.
    """
    paths = counter_paths(data_dir)
    target = panel_target(spark, data_dir)

    def build():
        frames = read_counters(spark, paths)
        require_same_horizon(frames)
        return panel_by_month(frames)

    return derived_table(spark, target, list(paths.values()), build, partition_by=PARTITIONS)


def panel_target(spark: SparkSession, data_dir: str) -> str:
    """Where the stored panel of ``data_dir`` lives in the shared store."""
    return store_path(spark, "tables", "panel", data_dir)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel of ``data_dir`` into the shared store and return the stored table."""
    target = panel_target(spark, data_dir)
    store_panel(spark, counter_paths(data_dir), target)
    return read_current(spark, target).select(*PANEL_COLUMNS)


# ---------------------------------------------------------------- dimension

def build_dimension(names: DataFrame, country_codes: DataFrame, name_fixes: DataFrame,
                    population: DataFrame, year: int | str = 2020) -> DataFrame:
    """Country dimension: one row per distinct feed name with code, continent, population.

    name → lookup alias → alpha-2 code → continent; a miss at any step gives code
    UNKNOWN and continent Unknown, then caller fixes override continent and code.
    Population is the chosen year's value of the population row whose (aliased) name equals
    the feed name, largest on several matches, 0 when none. Comparisons are exact.

    The lookups are small, so the planner broadcasts them by its size estimate, and
    adaptive execution re-checks the measured size at run time; a lookup that grows past
    the threshold falls back to a shuffle join instead of failing.
    """
    dim = names.select(F.col("country_region").alias("name")).distinct()

    alias = fix_set(name_fixes, "lookup_alias").withColumnRenamed("match_value", "name")
    dim = (dim.join(alias, "name", "left")
           .select("name", F.coalesce("new_value", "name").alias("lookup_name")))

    codes = (country_codes.select(F.col("name").alias("lookup_name"), "alpha2", "continent_code")
             .dropDuplicates(["lookup_name"]))
    continent_map = F.create_map(*[F.lit(x) for kv in CONTINENT_NAMES.items() for x in kv])
    continent = F.try_element_at(continent_map, F.col("continent_code"))
    dim = (dim.join(codes, "lookup_name", "left")
           .select("name",
                   F.when(continent.isNull(), F.lit("UNKNOWN")).otherwise(F.col("alpha2")).alias("code"),
                   F.coalesce(continent, F.lit("Unknown")).alias("continent")))

    for set_name, column in (("continent_fix", "continent"), ("code_fix", "code")):
        fix = fix_set(name_fixes, set_name).withColumnRenamed("match_value", "name")
        dim = (dim.join(fix, "name", "left")
               .withColumn(column, F.coalesce("new_value", column)).drop("new_value"))

    pop_alias = (fix_set(name_fixes, "population_alias")
                 .withColumnRenamed("match_value", "country_name"))
    pop = (population.select("country_name", F.col(f"`{year_column(population, year)}`").cast("bigint").alias("pop"))
           .join(pop_alias, "country_name", "left")
           .groupBy(F.coalesce("new_value", "country_name").alias("name"))
           .agg(F.max("pop").alias("pop")))
    dim = (dim.join(pop, "name", "left")
           .select("name", "code", "continent",
                   F.coalesce("pop", F.lit(0)).cast("bigint").alias("population")))
    return surrogate_key(dim).select("id", "code", "name", "continent", "population")


def dimension_from_dir(spark: SparkSession, data_dir: str, year: int | str = 2020) -> DataFrame:
    """The country dimension of the files in ``data_dir`` (not stored)."""
    confirmed = read_wide(spark, table_path(data_dir, "confirmed_wide"))
    population = read_wide(spark, table_path(data_dir, "population_wide"))
    return build_dimension(confirmed, read_table(spark, data_dir, "country_codes"),
                           read_table(spark, data_dir, "name_fixes"), population, year)


DIMENSION_INPUTS = ("confirmed_wide", "population_wide", "country_codes", "name_fixes")


def dimension_target(spark: SparkSession, data_dir: str) -> str:
    """Where the stored dimension of ``data_dir`` lives in the shared store."""
    return store_path(spark, "tables", "dimension", data_dir)


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of ``data_dir``, replace the stored one, return the stored table."""
    target = dimension_target(spark, data_dir)
    inputs = [table_path(data_dir, t) for t in DIMENSION_INPUTS]
    replace_table(dimension_from_dir(spark, data_dir), target, source=fingerprint(spark, inputs))
    return read_current(spark, target)


# ---------------------------------------------------------------- drops of CSV files

def load_feed_drop(spark: SparkSession, drop: str, lookups_dir: str, target: str) -> dict[str, int]:
    """Load one drop of the feed's own CSV files: the three counter files and the population
    file in folder ``drop`` replace the panel and the dimension stored under ``target``.

    Country codes and name fixes are tables in ``lookups_dir``. Returns the number of rows written
    to each table; counter files that end on different days raise before anything is written.
    """
    def path(table: str) -> str:
        return f"{drop}/{table}.csv"

    counters = {m: path(t) for m, t in COUNTER_TABLES.items()}
    dimension = build_dimension(
        read_wide(spark, counters["confirmed"]), read_table(spark, lookups_dir, "country_codes"),
        read_table(spark, lookups_dir, "name_fixes"), read_wide(spark, path("population_wide"), POPULATION_IDS))
    panel_rows = store_panel(spark, counters, f"{target}/panel")
    return {"panel": panel_rows, "dimension": replace_table(dimension, f"{target}/dimension")}


def loaded_drop(spark: SparkSession, target: str) -> DataFrame:
    """The enriched panel of the tables that :func:`load_feed_drop` stored under ``target``."""
    return enrich(read_current(spark, f"{target}/panel"), read_current(spark, f"{target}/dimension"))


# ---------------------------------------------------------------- enriched panel

def enrich(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach continent, population and code to every panel row by exact country name.

    The dimension has one row per name, so no panel row is repeated or lost.
    """
    side = dim.select(F.col("name").alias("country_region"), "continent", "population", "code")
    return panel.join(side, "country_region", "left").select(
        *PANEL_COLUMNS, "continent", "population", "code")


def stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension of ``data_dir`` as a stored table, built once per version of its files."""
    inputs = [table_path(data_dir, t) for t in DIMENSION_INPUTS]
    target = dimension_target(spark, data_dir)
    return derived_table(spark, target, inputs, lambda: dimension_from_dir(spark, data_dir))


def enriched_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched panel of ``data_dir``, from the stored panel and dimension."""
    return enrich(stored_panel(spark, data_dir), stored_dimension(spark, data_dir))


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched panel every dashboard view reads."""
    return enriched_from_dir(spark, data_dir)


FLAG_PREFIX = "https://flags.example.test/w320/"


def flag_links(dim: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
    """Flag image link of every dimension row from its lower-cased code; nothing is fetched."""
    return dim.select("name", "code",
                      F.concat(F.lit(prefix), F.lower("code"), F.lit(".png")).alias("link"))


def country_flag_links(spark: SparkSession, data_dir: str, prefix: str = FLAG_PREFIX) -> DataFrame:
    """Flag image link of every stored dimension country."""
    return flag_links(stored_dimension(spark, data_dir), prefix)


def panel_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of every committed load of ``data_dir``'s panel (version, rows written,
    commit time, input fingerprint), after making sure the current input files are loaded."""
    stored_panel(spark, data_dir)
    return load_history(spark, panel_target(spark, data_dir))
