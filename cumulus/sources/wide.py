"""Wide time-series files: a few id columns, then one column per day (or year).

The header grows by one column a day, so the schema is never fixed in code: it is built
from each file's own header. Day names are parsed on the driver from the header alone
(metadata, not data), which turns every day column into a typed date literal.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

# Ids of the counter files, in file order, with their storage types.
COUNTER_IDS = (("province_state", T.StringType()), ("country_region", T.StringType()),
               ("lat", T.DoubleType()), ("lon", T.DoubleType()))

# Ids of the yearly population file.
POPULATION_IDS = (("country_name", T.StringType()), ("country_code", T.StringType()))

# Header spellings of a day column: dYYYYMMDD, or the feed's month/day/two-digit year.
_DAY_COMPACT = re.compile(r"^d(\d{4})(\d{2})(\d{2})$")
_DAY_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2})$")


def header_day(name: str) -> dt.date | None:
    """The date a header names, or None when the column is not a day column."""
    m = _DAY_COMPACT.match(name)
    if m:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    m = _DAY_US.match(name)
    if m:
        return dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    return None


def day_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column name, date) of every day column of a wide frame, in date order."""
    days = [(c, header_day(c)) for c in df.columns]
    return sorted([(c, d) for c, d in days if d is not None], key=lambda cd: cd[1])


def year_column(df: DataFrame, year: int | str) -> str:
    """Name of one year's column in the yearly population table: ``y2020`` or plain ``2020``."""
    found = [c for c in df.columns if c in (f"y{year}", str(year))]
    if not found:
        raise ValueError(f"no column for the year {year}")
    return found[0]


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """CSV as the feeds write it: a header, quotes doubled inside quoted text, which may hold line breaks."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True)


def read_wide(spark: SparkSession, path: str, id_schema=COUNTER_IDS,
              value_type: T.DataType = T.LongType()) -> DataFrame:
    """Read a wide file with a schema built from its own header.

    Parquet files carry their header in the footer. CSV files are read twice: once for the
    header line only, then with an explicit schema (ids typed as given, every other column
    ``value_type``) so no values are inferred. Quoted names with commas are kept whole.
    """
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        header = csv_reader(spark).csv(path).columns
        id_types = dict(id_schema)
        id_names = [n for n, _ in id_schema]
        fields = []
        for i, name in enumerate(header):
            target = id_names[i] if i < len(id_names) else name
            fields.append(T.StructField(target, id_types.get(target, value_type), True))
        schema = T.StructType(fields)
        return csv_reader(spark).schema(schema).option("mode", "FAILFAST").csv(path)
    return spark.read.parquet(path)
