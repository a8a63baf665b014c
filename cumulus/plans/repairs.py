"""Counters made fit for daily figures: gaps filled, restatements spread back, a stopped feed held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.series import together
from cumulus.plans.panel import MEASURES, REGION, stored_panel


def repaired(panel: DataFrame) -> DataFrame:
    """``panel`` with counters that never fall, and what each day adds to them (``new_`` columns).

    A recovered count of 0 after a positive one means that the feed stopped and counts as missing. A missing value
    takes the region's latest one, 0 before the first. A value that is later restated downward is lowered to the
    restatement, so no day is negative and the days still add up. A measure that a region never reports stays NULL.
    """
    region = Window.partitionBy(*REGION)
    past = region.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future = region.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stopped = (F.col("recovered") == 0) & (F.max("recovered").over(past) > 0)
    out = together(panel.select(*REGION, "date", *MEASURES), "country_region", "province_state").withColumn("recovered", F.when(~stopped, F.col("recovered")))
    filled = {m: F.when(F.count(m).over(region) > 0, F.coalesce(F.last(m, ignorenulls=True).over(past), F.lit(0))) for m in MEASURES}
    out = out.withColumns(filled).withColumns({m: F.min(m).over(future) for m in MEASURES})
    before = region.orderBy("date")
    return out.withColumns({f"new_{m}": F.col(m) - F.coalesce(F.lag(m).over(before), F.col(m)) for m in MEASURES})


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel with repaired counters and daily new values."""
    return repaired(stored_panel(spark, data_dir))
