"""Session helpers: a SparkSession configured the way the jobs expect, and the shared
folder where jobs keep stored tables, stream progress and lineage cuts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day arithmetic, adaptive execution (runtime
# broadcast conversion, partition coalescing and skew-join splitting), Arrow batches, and
# stream state on disk: deduplicating streams keep every id, more than fits in memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cumulus",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and stream progress.

    Read from ``spark.cumulus.store.dir`` when set, else from ``spark.checkpoint.dir``, else the
    session's SQL warehouse folder. All three name shared storage on a cluster.
    """
    conf = spark.conf
    for key in ("spark.cumulus.store.dir", "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cumulus"


# Version of the layout of stored tables and stream progress. Raising it when a layout
# changes (a log's columns, a state schema) keeps jobs from reading state written by an
# older layout: they start fresh beside it instead.
STORE_LAYOUT = "layout4"


def store_path(spark: SparkSession, kind: str, name: str, source: str | None = None) -> str:
    """A stable location under :func:`shared_dir` for one job's output or progress.

    ``source`` (usually the input folder) keeps jobs over different inputs apart.
    """
    path = f"{shared_dir(spark)}/{STORE_LAYOUT}/{kind}/{name}"
    if source is not None:
        path += "/" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return path


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder: what reads it again, also after losing
    an executor, doesn't repeat the work before it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """While this holds, Spark removes what a query shuffled as soon as the query ends, not when memory runs low.
    For jobs of several steps that store what later steps read."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
