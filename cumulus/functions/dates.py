"""Date column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def complete_partial_date(text: Column, precision: Column) -> Column:
    """Year-precision dates get ``-01-01`` appended; other rows keep their text."""
    return F.when(precision == "year", F.concat(text, F.lit("-01-01"))).otherwise(text)


def full_date(text: Column) -> Column:
    """The text as a date when it is a full ``YYYY-MM-DD`` date, else NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def format_day(col: Column, us: bool = False) -> Column:
    """ISO ``yyyy-MM-dd`` text, or ``MM/dd/yyyy`` with ``us``."""
    return F.date_format(col, "MM/dd/yyyy" if us else "yyyy-MM-dd")
