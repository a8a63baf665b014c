"""Query-string parameters of a link, read as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def query_pairs(url: Column) -> Column:
    """The ``name=value`` pairs of the text after the first ``?`` up to any ``#``."""
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    return F.filter(F.split(query, "&"), lambda p: p != "")


def param_number(url: Column, name: str) -> Column:
    """The first ``name`` parameter (exact, case-sensitive) percent-decoded and read as a
    decimal number with surrounding spaces allowed; NULL when absent or unreadable.

    Each step is a transform, so that a step's result is named once and not computed anew wherever it is used.
    """
    named = F.filter(query_pairs(url), lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    at = F.transform(F.slice(named, 1, 1), lambda p: F.struct(p.alias("pair"), F.instr(p, "=").alias("equals")))
    decoded = F.transform(at, lambda v: F.when(v["equals"] > 0, F.trim(F.try_url_decode(
        v["pair"].substr(v["equals"] + 1, F.lit(1 << 30))))))
    return F.get(F.transform(decoded, lambda d: F.when(d.rlike(DECIMAL_NUMBER), d.cast("double"))), 0)
