"""Gaussian kernel density of one numeric column on an evenly spaced grid.

The bandwidth follows the common rule of thumb h = 0.9 * min(sd, IQR/1.34) * N^(-1/5),
falling back to sd, then |x|, then 1 when it is 0. The grid has ``n`` points from
min - 3h to max + 3h.

Exact form: identical values are counted first, then every distinct value contributes
only to grid points within 40h of it; farther terms are exp(-800) or less, which is 0.0 in
double precision, so the truncation changes no bit of the sum. Binned form: values are
first spread linearly onto a fine grid (spacing h/50) so the Gaussian sum runs over at most
a few thousand weighted points however large the table is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.quantiles import exact_quantiles

REACH = 40.0          # kernel terms beyond REACH bandwidths are exactly 0.0 in double
BIN_FRACTION = 50.0   # binned form: grid spacing is h / BIN_FRACTION


def density_stats(values: DataFrame, col: str) -> dict:
    """Count, extremes, sd, quartiles and one value: a one-row summary read on the driver.

    The quartiles are exact and interpolated, computed without a single-task aggregate
    for large inputs.
    """
    v = F.col(col).cast("double")
    row = values.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                     F.stddev_samp(v).alias("sd"), F.first(v, ignorenulls=True).alias("x1")).first()
    stats = row.asDict()
    stats["q"] = exact_quantiles(values, col, [0.25, 0.75]) if stats["n"] else None
    return stats


def bandwidth(stats) -> float:
    """Rule-of-thumb bandwidth 0.9 * min(sd, IQR/1.34) * N^(-1/5), with fallbacks sd, |x|, 1."""
    n, sd = stats["n"], stats["sd"] or 0.0
    iqr = stats["q"][1] - stats["q"][0]
    lo = min(sd, iqr / 1.34)
    if lo == 0:
        lo = sd or abs(stats["x1"]) or 1.0
    return 0.9 * lo * n ** (-0.2)


def _grid_density(weighted: DataFrame, n_values: int, lo: float, hi: float, h: float,
                  points: int) -> DataFrame:
    """Sum weighted Gaussian terms at each grid point reached; weighted = (v, w)."""
    spark = weighted.sparkSession
    x0 = lo - 3 * h
    step = (hi - lo + 6 * h) / (points - 1)
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - REACH * h - x0) / step).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + REACH * h - x0) / step).cast("int"))
    hits = weighted.select("v", "w", F.explode(F.sequence(first, last)).alias("i"))
    x = F.lit(x0) + F.col("i") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    sums = hits.groupBy("i").agg(F.sum(F.col("w") * F.exp(-(z * z) / 2)).alias("s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
    norm = n_values * h * math.sqrt(2 * math.pi)
    return grid.join(sums, "i", "left").select(
        "i", (F.lit(x0) + F.col("i") * F.lit(step)).alias("x"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(norm)).alias("density"))


def _empty(values: DataFrame) -> DataFrame:
    return values.sparkSession.createDataFrame([], "i int, x double, density double")


def kernel_density(values: DataFrame, col: str, points: int = 512) -> DataFrame:
    """Exact Gaussian kernel density of ``col`` (NULLs ignored); no rows for < 2 values."""
    stats = density_stats(values, col)
    if stats["n"] < 2:
        return _empty(values)
    h = bandwidth(stats)
    weighted = (values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
                .groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w")))
    return _grid_density(weighted, stats["n"], stats["lo"], stats["hi"], h, points)


def kernel_density_binned(values: DataFrame, col: str, points: int = 512) -> DataFrame:
    """Kernel density from values spread linearly onto a grid of spacing h/50.

    Bandwidth and grid come from the exact statistics; only the Gaussian sum is
    approximated (relative error far below 1e-3 of the peak).
    """
    stats = density_stats(values, col)
    if stats["n"] < 2:
        return _empty(values)
    h = bandwidth(stats)
    lo, hi = stats["lo"], stats["hi"]
    delta = h / BIN_FRACTION
    t = (F.col(col).cast("double") - F.lit(lo)) / F.lit(delta)
    j = F.floor(t)
    frac = t - j
    spread = (values.filter(F.col(col).isNotNull())
              .select(F.inline(F.array(
                  F.struct(j.cast("long").alias("j"), (1 - frac).alias("w")),
                  F.struct((j + 1).cast("long").alias("j"), frac.alias("w"))))))
    bins = spread.groupBy("j").agg(F.sum("w").alias("w"))
    weighted = bins.select((F.lit(lo) + F.col("j") * F.lit(delta)).alias("v"), "w")
    return _grid_density(weighted, stats["n"], lo, hi, h, points)
