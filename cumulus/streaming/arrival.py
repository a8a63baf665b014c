"""Load-on-arrival: keep a stored table current as drops of input files arrive.

Files arrive in drops, one folder per drop, in any order and over any number of runs. An
input is a CSV or Parquet file named after its table, or a folder of part files named like
it (as Spark writes tables), which counts once its writer has finished: it has left the ``_SUCCESS``
marker or, as not every writer leaves one, nothing has come for ``SETTLED`` seconds and no unfinished write is left.
A ``binaryFile`` stream (path and times only; contents are never read here) records each
arriving file in a manifest. Then the newest complete drop that is newer than the last one
handled is loaded; older unloaded drops are skipped, even if they complete later. Drops are
ordered by when their first file arrived, then by folder name. Every handled drop is logged,
so a restart never loads a drop twice; a drop whose load failed is not logged, so the next run
tries it again, whether or not new files came.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.streaming.common import BINARY_FILE_SCHEMA, read_batches, run_to_end, write_batch

MANIFEST_SCHEMA = "drop string, input string, file string, in_folder boolean, modificationTime timestamp"
SETTLED = 60
LOG_SCHEMA = "drop string, began timestamp, status string, detail string"


def arrivals(spark: SparkSession, landing: str, inputs: Sequence[str]) -> DataFrame:
    """Stream of the arriving files of ``inputs``: a file named like an input, or a part file
    inside a folder named like it."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "true").load(landing).select("path", "modificationTime"))
    name = rf"^(.*)/(({'|'.join(inputs)})\.(?:parquet|csv|csv\.gz))(/[^/]+)?$"
    part = lambda k: F.regexp_extract("path", name, k)
    return files.filter(F.col("path").rlike(name)).select(
        part(1).alias("drop"), part(3).alias("input"), part(2).alias("file"),
        (part(4) != "").alias("in_folder"), "modificationTime")


def _finished(spark: SparkSession, folder: str, latest: float) -> bool:
    """Whether the writer of ``folder``, whose newest file is from ``latest`` (seconds since 1970), has finished.
    Readers hide markers and unfinished writes, so ask the file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(f"{folder}/_SUCCESS")):
        return True
    return time.time() - latest >= SETTLED and not files.exists(path(f"{folder}/_temporary"))


def newest_complete_drop(spark: SparkSession, manifest: DataFrame, log: DataFrame, inputs: Sequence[str], whole: bool = False):
    """(drop, began, {input: path}) of the newest drop that holds every input and is newer than
    all handled ones, or None. Folders still being written don't count, unless all are known to be ``whole``."""
    drops = manifest.groupBy("drop", "input").agg(
        F.min("modificationTime").alias("began"), F.min(F.struct("file", "in_folder")).alias("found"),
        F.max("modificationTime").cast("double").alias("latest")
    ).groupBy("drop").agg(F.min("began").alias("began"), F.collect_list(F.struct("input", "latest", "found.*")).alias("found"))
    ready = drops.filter(F.size("found") == len(inputs))
    done = log.agg(F.max(F.struct("began", "drop"))).first()[0]
    if done is not None:
        ready = ready.filter(F.struct("began", "drop") > F.struct(
            F.lit(done["began"]).alias("began"), F.lit(done["drop"]).alias("drop")))
    for row in ready.orderBy(F.desc("began"), F.desc("drop")).toLocalIterator():
        paths = {f["input"]: f"{row['drop']}/{f['file']}" for f in row["found"]}
        if whole or all(_finished(spark, paths[f["input"]], f["latest"]) for f in row["found"] if f["in_folder"]):
            return row["drop"], row["began"], paths
    return None


def load_on_arrival(spark: SparkSession, landing: str, inputs: Sequence[str], state_dir: str,
                    load: Callable[[dict[str, str]], None],
                    refusal: type[Exception] | tuple[type[Exception], ...] = (), whole: bool = False) -> None:
    """Record what has arrived in ``landing``, then load the newest complete drop.

    ``inputs`` are table names; ``load`` receives {table name: path} and raises ``refusal`` to
    reject the drop for good. Any other error leaves the drop to the next run. With ``whole``, no writer is at work in
    ``landing``: folders count at once, however new they are and without a marker.
    """
    manifest_dir, log_dir = f"{state_dir}/manifest", f"{state_dir}/log"
    run_to_end(arrivals(spark, landing, inputs).writeStream
               .foreachBatch(lambda batch, batch_id: write_batch(batch, manifest_dir, batch_id))
               .option("checkpointLocation", f"{state_dir}/checkpoint"))
    newest = newest_complete_drop(spark, read_batches(spark, manifest_dir, MANIFEST_SCHEMA),
                                  read_batches(spark, log_dir, LOG_SCHEMA), inputs, whole)
    if newest is None:
        return
    drop, began, paths = newest
    try:
        load(paths)
        status, detail = "loaded", ""
    except refusal as exc:  # the stored table is unchanged
        status, detail = "rejected", f"{type(exc).__name__}: {exc}"
    spark.createDataFrame([(drop, began, status, detail)], LOG_SCHEMA).write.mode("append").parquet(log_dir)


def arrival_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every drop the arrival job handled, with its status."""
    return read_batches(spark, f"{state_dir}/log", LOG_SCHEMA)
