"""Map feature collections: one row per feature keyed by its ADMIN name, with the
geometry passed through as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def features_from_table(borders: DataFrame) -> DataFrame:
    """Flatten a borders table (type, properties<ADMIN, ISO_A3>, geometry text)."""
    return borders.select(
        F.col("properties.ADMIN").alias("id"), F.col("properties.ADMIN").alias("country"),
        F.col("properties.ISO_A3").alias("iso_a3"),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        F.col("geometry"))


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection files: one row per feature with the properties as a
    string map and the geometry as JSON text (Polygon and MultiPolygon alike)."""
    doc = (spark.read.option("multiLine", True)
           .schema("type string, features array<struct<type: string, id: string, "
                   "properties: map<string, string>, geometry: variant>>")
           .json(path))
    feats = doc.select(F.inline("features"))
    return feats.select("type", "id", "properties",
                        F.to_json(F.col("geometry")).alias("geometry"))


def write_feature_collection(features: DataFrame, feature_col: str, path: str,
                             order_col: str | None = None) -> None:
    """Write one FeatureCollection file from rows holding one feature's JSON text each.

    A collection is a single JSON document, so the map's bounded feature set is written by
    one task: the opening line, the features separated by commas, then the closing line.
    """
    spark = features.sparkSession
    order = F.col(order_col or feature_col)
    numbered = features.select(
        F.row_number().over(Window.orderBy(order, F.col(feature_col))).alias("n"),
        F.col(feature_col).alias("feature"))
    body = numbered.select(
        F.lit(1).alias("k"), "n",
        F.concat(F.when(F.col("n") > 1, F.lit(",")).otherwise(F.lit("")), "feature").alias("line"))
    frame = spark.createDataFrame(
        [(0, 0, '{"type": "FeatureCollection", "features": ['), (2, 0, "]}")],
        "k int, n int, line string")
    lines = frame.unionByName(body)
    (lines.repartition(1).sortWithinPartitions("k", "n").select("line")
     .write.mode("errorifexists").text(path))
