"""Left folds over an integer array column, as native higher-order expressions.

Integer results are exact: they are accumulated in DECIMAL(38, 0) and only returned as
BIGINT when they fit, so a sum beyond 64 bits gives NULL instead of wrapping. Products
and quotients are computed in double. Empty or zero-divisor folds give NULL where the
result is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _exact_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast(_EXACT), lambda acc, x: acc + x.cast(_EXACT))


def _rest(nums: Column) -> Column:
    return F.slice(nums, 2, F.greatest(F.size(nums) - 1, F.lit(0)))


def exact_sum(nums: Column) -> Column:
    """Exact integer sum (0 for an empty array)."""
    return _exact_sum(nums)


def exact_subtract(nums: Column) -> Column:
    """First element minus the sum of the rest, exact; NULL when empty."""
    return F.when(F.size(nums) > 0, F.get(nums, 0).cast(_EXACT) - _exact_sum(_rest(nums)))


def fits_bigint(value: Column) -> Column:
    """The exact value as BIGINT, NULL when it does not fit in 64 bits."""
    return value.try_cast("bigint")


def fold_sum(nums: Column) -> Column:
    """Integer sum; 0 when empty, NULL when it does not fit in 64 bits."""
    return fits_bigint(exact_sum(nums))


def fold_subtract(nums: Column) -> Column:
    """First element minus the sum of the rest; NULL when empty or not fitting in 64 bits."""
    return fits_bigint(exact_subtract(nums))


def fold_product(nums: Column) -> Column:
    """Product in double; 1.0 for an empty array."""
    return F.aggregate(nums, F.lit(1.0), lambda acc, x: acc * x.cast("double"))


def fold_divide(nums: Column) -> Column:
    """First element divided by each later one in turn, in double; NULL when empty or
    when any divisor is 0."""
    rest = _rest(nums)
    quotient = F.aggregate(rest, F.get(nums, 0).cast("double"), lambda acc, x: acc / x.cast("double"))
    return F.when((F.size(nums) > 0) & ~F.exists(rest, lambda x: x == 0), quotient)
