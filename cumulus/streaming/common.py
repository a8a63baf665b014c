"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cumulus.sources.sinks import NoCommittedVersion, current_version, read_current, replace_table
from cumulus.sources.tables import table_path

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name``: every Parquet file that appears in its folder.

    A table stored as a folder is streamed as it is; a table stored as one file is
    streamed from its parent folder, restricted to that file name.
    """
    path = table_path(data_dir, name)
    static = spark.read.parquet(path)
    files = static.inputFiles()
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path))
    if single:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)


def run_to_end(writer) -> None:
    """Process everything available now, then stop (a restartable batch-like run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch=<id>``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``folder`` (empty with ``schema`` when none yet)."""
    try:
        return spark.read.parquet(folder).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class KeptState:
    """State that a stream adds to, merged as it grows.

    Each micro-batch writes what it found (:meth:`add`). After a run, :meth:`merged` folds that into the stored state
    and publishes the result as its next version. What later batches find lies beside the version they follow, so a
    run reads the newest state and its own batches, never older ones. ``merge`` must not depend on order or on
    rows that come twice: then a batch that is replayed, or a run that stops before it has merged, changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.table, self.schema, self.merge = spark, f"{folder}/state", schema, merge
        try:
            self.version = current_version(spark, self.table)
        except NoCommittedVersion:
            self.version = None
        self.batches = f"{folder}/found/{self.version or 'first'}"

    def add(self, found: DataFrame, batch_id: int) -> None:
        """Store what batch ``batch_id`` found; a replay overwrites it."""
        write_batch(self.merge(found), self.batches, batch_id)

    def merged(self) -> DataFrame:
        """The state with everything added since its last version."""
        found = read_batches(self.spark, self.batches, self.schema)
        if self.version is not None:
            if found.isEmpty():
                return read_current(self.spark, self.table)
            found = found.unionByName(read_current(self.spark, self.table))
        replace_table(self.merge(found), self.table)
        return read_current(self.spark, self.table)
