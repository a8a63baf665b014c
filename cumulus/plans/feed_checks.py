"""Checks on the feed's input files: regions on which the counter files disagree, and country
names that match no code, population or map name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.reshape import fix_set, packed_days, recode_values
from cumulus.plans.panel import REGION, counter_paths, read_counters
from cumulus.sources.tables import read_table, table_path
from cumulus.sources.wide import day_columns, read_wide


# ---------------------------------------------------------------- counter files

def disagreements(frames: dict[str, DataFrame]) -> DataFrame:
    """Regions that some of the counter files have and others lack, with each file's largest value.

    ``moved`` tells that a file lacking the region reports the same place under other
    coordinates. The panel loses what such a file counts there.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(*REGION, F.lit(m).alias("file"), F.array_max(packed_days(df, [d for _, d in day_columns(df)])).alias("value"))
        for m, df in frames.items()])
    of_file = lambda m: F.col("file") == m
    regions = rows.groupBy(*REGION).agg(
        *[F.bool_or(of_file(m)).alias(f"in_{m}") for m in frames],
        *[F.max(F.when(of_file(m), F.col("value"))).alias(f"max_{m}") for m in frames])
    place = Window.partitionBy("province_state", "country_region")
    moved = reduce(Column.__or__, [~F.col(f"in_{m}") & F.bool_or(f"in_{m}").over(place) for m in frames])
    everywhere = reduce(Column.__and__, [F.col(f"in_{m}") for m in frames])
    return regions.withColumn("moved", moved).filter(~everywhere)


def reconcile_counter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions on which the three counter files of ``data_dir`` disagree."""
    return disagreements(read_counters(spark, counter_paths(data_dir)))


# ---------------------------------------------------------------- country names

def _sequences(name: str) -> Column:
    """Distinct three-character sequences of a name, lower-cased."""
    text = F.lower(F.col(name))
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def most_similar(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per (link, country_region) of ``names`` the candidate of the same link that shares the
    largest part of its three-character sequences; ties take the smallest name. Names without a shared
    sequence have no row."""
    n = names.withColumn("grams", _sequences("country_region"))
    c = candidates.withColumn("grams", _sequences("name"))
    shared = (n.select("link", "country_region", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
              .join(c.select("link", "name", F.size("grams").alias("c"), F.explode("grams").alias("gram")), ["link", "gram"])
              .groupBy("link", "country_region", "name", "n", "c").agg(F.count(F.lit(1)).alias("both")))
    scored = shared.withColumn("similarity", F.col("both") / (F.col("n") + F.col("c") - F.col("both")))
    best = scored.groupBy("link", "country_region").agg(
        F.min(F.struct((-F.col("similarity")).alias("worse"), "name", "similarity")).alias("best"))
    return best.select("link", "country_region", F.col("best.name").alias("suggestion"), "best.similarity")


def gaps(confirmed: DataFrame, codes: DataFrame, population: DataFrame, borders: DataFrame,
         fixes: DataFrame) -> DataFrame:
    """Feed countries without a code, population or map name, after all corrections, with the
    unused name most like theirs and their cases on the latest day."""
    latest = F.col(f"`{day_columns(confirmed)[-1][0]}`")
    countries = (confirmed.select(*REGION, latest.cast("bigint").alias("cases")).distinct()
                 .groupBy("country_region").agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("confirmed")))
    feed = countries.select("country_region")
    as_is = F.col("country_region").alias("key")
    wanted = {
        "lookup": recode_values(feed, "country_region", fix_set(fixes, "lookup_alias"), out="key"),
        "population": feed.select("country_region", as_is),
        "map": recode_values(feed, "country_region", fix_set(fixes, "map_alias"), out="key")}
    admins = borders.select(F.col("properties.ADMIN").alias("name"))
    known = {
        "lookup": codes.select("name", F.col("name").alias("key")),
        "population": recode_values(population.select(F.col("country_name").alias("name")), "name",
                                    fix_set(fixes, "population_alias"), out="key"),
        "map": admins.select("name", F.col("name").alias("key"))}
    stacked = lambda tables: reduce(DataFrame.unionByName, [t.withColumn("link", F.lit(k)) for k, t in tables.items()])
    wanted, known = stacked(wanted), stacked(known).filter(F.col("name").isNotNull()).distinct()
    missing = wanted.join(known, ["link", "key"], "left_anti").select("link", "country_region")
    territories = fix_set(fixes, "promote_territory").select(F.lit("map").alias("link"), F.col("new_value").alias("name"))
    unused = known.join(wanted, ["link", "key"], "left_anti").join(territories, ["link", "name"], "left_anti")
    found = most_similar(missing, unused.select("link", "name").distinct())
    return (missing.join(countries, "country_region").join(found, ["link", "country_region"], "left")
            .select("country_region", "link", "confirmed", "suggestion", "similarity"))


def name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names of the feed in ``data_dir`` that need a correction, and which one to add."""
    return gaps(read_wide(spark, table_path(data_dir, "confirmed_wide")), read_table(spark, data_dir, "country_codes"),
                read_wide(spark, table_path(data_dir, "population_wide")), read_table(spark, data_dir, "borders"),
                read_table(spark, data_dir, "name_fixes"))
