"""Order-dependent operations on series: sampling, differences, percentage changes and
end trimming.

Every window here is partitioned by an entity and ordered by date, so the rows of one
window partition are bounded by the number of dates. Windows without a partition are only
applied to data already reduced to one row per date.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEKLY = "weekly"
DAILY = "daily"


def sample_dates(df: DataFrame, freq: str = WEEKLY, date_col: str = "date") -> DataFrame:
    """Weekly keeps Mondays (it samples a cumulative value, it does not sum a week);
    daily keeps every date. A filter on the date also reaches the scan of a stored panel."""
    if freq == DAILY:
        return df
    if freq != WEEKLY:
        raise ValueError(f"freq must be {WEEKLY!r} or {DAILY!r}, not {freq!r}")
    return df.filter(F.weekday(F.col(date_col)) == 0)


ROWS_TOGETHER = 1 << 20


def together(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each group in one task, about ``ROWS_TOGETHER`` rows in each: windows over
    ``keys`` then sort in memory, however well the rows compress. ``df`` is counted first."""
    spread = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_TOGETHER))
    return df.repartition(spread, *keys)


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def difference(col: str, keys: Sequence[str] = (), order: str = "date") -> Column:
    """Value minus the previous row's; 0 on the first row or when either is NULL."""
    c = F.col(col)
    return F.coalesce(c - F.lag(c).over(_window(keys, order)), F.lit(0))


def percent_change(col: str, keys: Sequence[str] = (), order: str = "date") -> Column:
    """100*(value/previous - 1); 0 on the first row, when either is NULL, or for x/0."""
    c = F.col(col)
    ratio = F.try_divide(c.cast("double"), F.lag(c).over(_window(keys, order)).cast("double"))
    return F.coalesce((ratio - F.lit(1.0)) * F.lit(100.0), F.lit(0.0))


def trim_ends(df: DataFrame, keys: Sequence[str] = (), first: bool = True, last: bool = True,
              date_col: str = "date") -> DataFrame:
    """Drop each group's earliest and/or latest date (the table's when ``keys`` is empty).

    The bounds are a grouped aggregate joined back, not a window, so a group holding a
    large share of the rows is reduced map-side instead of landing in one task.
    """
    if not (first or last):
        return df
    bounds = [F.min(date_col).alias("__first"), F.max(date_col).alias("__last")]
    if keys:
        ends = df.groupBy(*keys).agg(*bounds)
        out = df.join(ends, list(keys), "left")
    else:
        ends = df.agg(*bounds)
        out = df.withColumns({"__first": ends.select("__first").scalar(),
                              "__last": ends.select("__last").scalar()})
    cond = F.lit(True)
    if first:
        cond = cond & (F.col(date_col) != F.col("__first"))
    if last:
        cond = cond & (F.col(date_col) != F.col("__last"))
    return out.filter(cond).drop("__first", "__last")


def rate(num: Column | str, den: Column | str, scale: float) -> Column:
    """scale*num/den as double; NULL (never infinity) when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double")) * F.lit(float(scale))


def zsum(col: str) -> Column:
    """Sum with NULL counted as 0 (an all-NULL group gives 0), as bigint."""
    return F.coalesce(F.sum(F.coalesce(F.col(col), F.lit(0))), F.lit(0)).cast("bigint")
