"""Stored tables that are replaced atomically, with a row-count report.

A Spark overwrite is not a transaction: a failed job can leave a half-written folder.
Each load therefore writes a new version folder and only then appends one row to a small
commit log. Readers open the newest committed version, so they see the old table or the
new one, never a mix; a failed load adds no commit and leaves the old version current.
Old versions are kept; pruning them is a retention decision left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])


class NoCommittedVersion(FileNotFoundError):
    """Raised when a stored table has never been written successfully."""


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, target: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, source: str | None = None) -> int:
    """Publish ``df`` as the new content of ``target``; return the number of rows written.

    The row count is observed during the write itself (no second pass over the data).
    ``source`` is recorded with the commit (for example a fingerprint of the input files).
    """
    spark = df.sparkSession
    version = _new_version()
    observation = Observation(f"rows_{version}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{target}/data/{version}")
    rows = int(observation.get["rows"])
    commit = spark.createDataFrame([(version, rows, source)],
                                   "version string, rows bigint, source string")
    (commit.select("version", "rows", F.current_timestamp().alias("committed_at"), "source")
     .coalesce(1).write.mode("append").json(f"{target}/commits"))
    return rows


def current_commit(spark: SparkSession, target: str):
    """The newest commit row (version, rows, committed_at, source) of ``target``."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{target}/commits")
        latest = commits.orderBy(F.desc("version")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoCommittedVersion(target) from exc
        raise
    if latest is None:
        raise NoCommittedVersion(target)
    return latest


def current_version(spark: SparkSession, target: str) -> str:
    """Name of the newest committed version of ``target``."""
    return current_commit(spark, target)["version"]


def read_current(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of ``target``."""
    return spark.read.format(fmt).load(f"{target}/data/{current_version(spark, target)}")


def load_history(spark: SparkSession, target: str) -> DataFrame:
    """Every committed load of ``target`` with its row count: the load audit."""
    return spark.read.schema(COMMIT_SCHEMA).json(f"{target}/commits")


def fingerprint(spark: SparkSession, paths) -> str:
    """A digest of the files under ``paths`` (name, size, modification time).

    Listing uses the ``binaryFile`` source without its content column, so no file is read.
    """
    import hashlib

    listing = (spark.read.format("binaryFile").load(list(paths))
               .select("path", "length", "modificationTime").collect())
    text = "\n".join(sorted(f"{r.path}|{r.length}|{r.modificationTime}" for r in listing))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def derived_table(spark: SparkSession, target: str, inputs, build,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Read ``target`` if its newest version was built from the current ``inputs``; else
    run ``build()`` (a DataFrame), publish it with :func:`replace_table` and read it back.

    This is the daily-load pattern: jobs that read a derived table pay for building it
    once per version of its inputs, and the stored copy also cuts the lineage.
    """
    digest = fingerprint(spark, inputs)
    try:
        commit = current_commit(spark, target)
        if commit["source"] == digest:
            return spark.read.parquet(f"{target}/data/{commit['version']}")
    except NoCommittedVersion:
        pass
    replace_table(build(), target, partition_by=partition_by, source=digest)
    return read_current(spark, target)
