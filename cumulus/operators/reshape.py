"""Reshaping: wide day columns to long rows, renames, recodes and overrides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.sources.wide import day_columns


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _stack_days(df: DataFrame, days, value_name: str) -> Column:
    """A ``stack`` generator giving (date, value) for each of ``days``.

    ``stack`` keeps NULL cells (SQL ``UNPIVOT`` drops them by default) and compiles to one
    generator, much cheaper than a 600-way ``Expand`` for long headers. It is written as
    one SQL expression: building hundreds of Column objects one by one costs more driver
    time than the whole job at small scale. A day absent from ``df``'s own header yields
    NULL values.
    """
    by_date = {d: c for c, d in day_columns(df)}
    items = []
    for d in days:
        value = (f"CAST(`{by_date[d].replace('`', '``')}` AS BIGINT)" if d in by_date
                 else "CAST(NULL AS BIGINT)")
        items.append(f"DATE'{d.isoformat()}', {value}")
    return F.expr(f"stack({len(days)}, {', '.join(items)}) AS (date, `{value_name}`)")


def unpivot_days(wide: DataFrame, ids: Sequence[str], value_name: str) -> DataFrame:
    """One row per id row and day column of ``wide``; empty cells stay as NULL rows."""
    days = [d for _, d in day_columns(wide)]
    return wide.select(*[_q(c) for c in ids], _stack_days(wide, days, value_name))


def packed_days(df: DataFrame, days) -> Column:
    """The cells of ``days`` as one array; a day absent from ``df``'s own header gives NULL."""
    by_date = {d: c for c, d in day_columns(df)}
    cells = [f"CAST(`{by_date[d].replace('`', '``')}` AS BIGINT)" if d in by_date else "CAST(NULL AS BIGINT)"
             for d in days]
    return F.expr(f"array({', '.join(cells)})")


def counters_by_month(measures: Mapping[str, DataFrame], keys: Sequence[str],
                      base: str = "confirmed") -> DataFrame:
    """Merge wide counter files in a single shuffle of one row per region and file, into one row
    per region and month: its ``dates`` and each measure's values on them as arrays.

    Each file's days travel as one array. Grouping by region treats NULL keys as equal, matches
    coordinates exactly and collapses verbatim repeated rows, which is the null-safe left join
    of the other measures onto ``base``: regions found only in another file have no ``base``
    array and are dropped.
    """
    days = [d for _, d in day_columns(measures[base])]
    names = list(measures)
    union = None
    for name, df in measures.items():
        packed = df.select(*[_q(k) for k in keys], F.lit(name).alias("measure"), packed_days(df, days).alias("cells"))
        union = packed if union is None else union.unionByName(packed)
    regions = union.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure") == name, F.col("cells"))).alias(name) for name in names])
    months, first = [], 1
    for month, found in groupby(days, lambda d: d.replace(day=1)):
        dates = [f"DATE'{d.isoformat()}'" for d in found]
        months.append(f"struct(DATE'{month.isoformat()}' AS month, {first} AS first, array({', '.join(dates)}) AS dates)")
        first += len(dates)
    by_month = regions.filter(_q(base).isNotNull()).select(*keys, F.explode(F.expr(f"array({', '.join(months)})")).alias("m"), *names)
    return by_month.select(*keys, "m.month", "m.dates", *[F.slice(name, F.col("m.first"), F.size("m.dates")).alias(name) for name in names])


def days_of_months(months: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per region and day of :func:`counters_by_month`, with its ``month``."""
    by_day = months.select(*keys, "month", F.posexplode("dates").alias("day", "date"), *names)
    return by_day.select(*keys, "date", *[F.get(name, "day").alias(name) for name in names], "month")


def counters_to_panel(measures: Mapping[str, DataFrame], keys: Sequence[str],
                      base: str = "confirmed") -> DataFrame:
    """Merge wide counter files into one long panel: one row per region and day of ``base``."""
    return days_of_months(counters_by_month(measures, keys, base), keys, list(measures)).drop("month")


def conform_schema(df: DataFrame, renames: Mapping[str, str],
                   schema: T.StructType | None = None) -> DataFrame:
    """Rename source headers to storage names, then cast and order to ``schema``."""
    out = df.withColumnsRenamed(dict(renames))
    if schema is None:
        return out
    return out.select(*[_q(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def surrogate_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique bigint with no meaning, without a global sort or shuffle.

    Each partition numbers its rows inside its own id range, so ids stay unique however
    many partitions there are.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` in that order (all when None) minus ``drop``; absent drops are ignored."""
    cols = list(keep) if keep is not None else df.columns
    return df.select(*[_q(c) for c in cols if c not in set(drop)])


def fix_set(fixes: DataFrame, name: str) -> DataFrame:
    """One correction list (``match_value`` → ``new_value``) out of a fixes table.

    Repeated copies of a row are collapsed, so a join never multiplies rows.
    """
    return (fixes.filter(F.col("fix_set") == name)
            .select("match_value", "new_value")
            .dropDuplicates(["match_value"]))


def recode_values(df: DataFrame, col: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Replace values of ``col`` listed in ``mapping`` (match_value, new_value); keep others.

    One join per mapping; the planner broadcasts it if its measured size allows.
    """
    m = mapping.select(F.col("match_value").alias("__m"), F.col("new_value").alias("__n"))
    joined = df.join(m, _q(col) == F.col("__m"), "left")
    return (joined.withColumn(out or col, F.coalesce(F.col("__n"), _q(col)))
            .drop("__m", "__n"))


def override_by_key(df: DataFrame, key: str, target: str, mapping: DataFrame) -> DataFrame:
    """Set ``target`` to the mapping's new_value where ``key`` matches; keep it elsewhere."""
    m = mapping.select(F.col("match_value").alias("__m"), F.col("new_value").alias("__n"))
    joined = df.join(m, _q(key) == F.col("__m"), "left")
    return (joined.withColumn(target, F.coalesce(F.col("__n"), _q(target)))
            .drop("__m", "__n"))


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing measures become 0."""
    return df.fillna(0, subset=list(cols))
