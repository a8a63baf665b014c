"""From raw documents to shuffled training shards: quality filter, near-duplicate removal,
benchmark decontamination, mixing of sources, sharding.

Every stage takes ``(spark, docs, folder)`` and returns what it keeps with the columns of ``docs``;
the last adds ``shard`` and ``slot``. Results are written and read again between stages, so a
lost executor or a restart never repeats a finished stage.

Every row counts, whether its doc_id is null or repeated; null texts are texts without words. Columns that
the stages don't use come through as they are, whatever their names; only ``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

import uuid
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cumulus.llm import contamination, mixing, near_text, quality, sharding
from cumulus.session import store_path
from cumulus.sources.tables import read_table


USED = ("doc_id", "text", "lang", "source")


def beside_other_columns(stage):
    """Give the columns that a stage doesn't use neutral names while it runs, so that none meets one of its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {f"column {k}": name for k, name in enumerate(docs.columns) if name not in USED}
        out = stage(spark, docs.withColumnsRenamed({name: neutral for neutral, name in others.items()}), folder)
        replaced = [neutral for neutral, name in others.items() if name in out.columns]
        return out.drop(*replaced).withColumnsRenamed(others)

    return run_stage


@beside_other_columns
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer, fitted on ``docs``, accepts."""
    return quality.assessed(docs, quality.fit(docs)).where("good").select(*docs.columns)


@beside_other_columns
def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_text.drop_near_duplicates(docs)


@beside_other_columns
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return contamination.marked(docs, read_table(spark, folder, "benchmark")).where("not contaminated").select(*docs.columns)


@beside_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.with_copies(docs)


@beside_other_columns
def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows with their shard and their slot in it."""
    return sharding.sharded(docs)


STAGES = [
    ("quality filter", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    out = store_path(spark, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
