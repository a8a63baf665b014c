"""Text column functions: number formatting, labels, title case and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_grouped(col: Column, digits: int) -> Column:
    """Number with a comma every three digits and ``digits`` decimals, rounded half to
    even on the exact binary value (``format_number``); NULL stays NULL."""
    return F.format_number(col, digits)


def format_decimal(col: Column, digits: int) -> Column:
    """As :func:`format_grouped` without thousands separators."""
    return F.regexp_replace(F.format_number(col, digits), ",", "")


def region_label(country: Column, province: Column) -> Column:
    """``Country, Province``, or the country alone when the province is NULL."""
    return F.concat_ws(", ", country, province)


def title_words(col: Column) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower-cased."""
    return F.initcap(col)


def link(prefix: str, value: Column, lower: bool = False) -> Column:
    """``prefix`` followed by the value (lower-cased when asked); nothing is fetched."""
    return F.concat(F.lit(prefix), F.lower(value) if lower else value)
