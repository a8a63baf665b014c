"""Song recommendation from links: each link's query string sets some of seven audio
features; missing ones take the catalogue's midpoints, values are clamped to the
catalogue's ranges, and the nearest catalogue song (plain Euclidean distance, unscaled,
so loudness weighs most) is recommended with the fields of a recommendation card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.text import link, title_words
from cumulus.functions.urls import param_number
from cumulus.operators.nearest import Index, build_index, nearest
from cumulus.plans.catalogue import AUDIO_FEATURES, midranges, read_songs
from cumulus.sources.tables import read_table

TRACK_PREFIX = "https://tracks.example.test/track/"


def probes_from_links(requests: DataFrame, ranges) -> DataFrame:
    """request_id plus the seven probe values: parsed and clamped, else the midpoint.

    ``ranges`` maps feature → (min, max, mid): seven small numbers read once.
    """
    cols = []
    for f in AUDIO_FEATURES:
        lo, hi, mid = ranges[f]
        # greatest/least skip NULLs, so an absent value must not reach the clamp.
        clamped = F.transform(F.array(param_number(F.col("url"), f)),
                              lambda v: F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi))).otherwise(F.lit(mid)))
        cols.append(F.get(clamped, 0).cast("double").alias(f))
    return requests.select("request_id", *cols)


def feature_ranges(songs: DataFrame) -> dict:
    """Minimum, maximum and midpoint of each audio feature, read once (seven rows)."""
    return {r["feature"]: (r["min_value"], r["max_value"], r["mid_value"])
            for r in midranges(songs).collect()}


def request_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One probe of seven feature values per recommendation link."""
    songs = read_songs(spark, data_dir)
    return probes_from_links(read_table(spark, data_dir, "song_requests"), feature_ranges(songs))


def song_index(songs: DataFrame) -> Index:
    """The catalogue rows with all seven features, ready to be searched by them."""
    return build_index(songs, AUDIO_FEATURES, ["id", "Genre"])


def recommend(songs: DataFrame, index: Index, probes: DataFrame, prefix: str = TRACK_PREFIX) -> DataFrame:
    """The nearest complete catalogue row of every probe, ties to the smallest id, then
    Genre, with the recommendation card's fields."""
    best = nearest(index, probes, "request_id")
    cards = songs.select("id", "Genre", "Title", "Artist", "Album_cover_link", "duration_ms").dropDuplicates(["id", "Genre"])
    return best.join(cards, ["id", "Genre"]).select(
        "request_id", "id", F.col("Title").alias("title"), F.col("Artist").alias("artist"),
        title_words(F.col("Genre")).alias("genre_label"),
        F.floor(F.col("duration_ms") / 1000 / 60).cast("bigint").alias("minutes"),
        F.col("Album_cover_link").alias("cover"), link(prefix, F.col("id")).alias("link"),
        "distance")


def recommend_songs(spark: SparkSession, data_dir: str, prefix: str = TRACK_PREFIX) -> DataFrame:
    """The nearest catalogue song of every recommendation link."""
    songs = read_songs(spark, data_dir)
    probes = probes_from_links(read_table(spark, data_dir, "song_requests"), feature_ranges(songs))
    return recommend(songs, song_index(songs), probes, prefix)


def similar(songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other songs nearest to each song (``id``, ``rank``, ``similar_id``, ``distance``).

    A song listed under several genres counts once, by its first complete row in the order of genres. Distances are
    rounded to 9 decimals; equal ones rank by id.
    """
    complete = songs.dropna(subset=list(AUDIO_FEATURES))
    single = complete.groupBy("id").agg(F.min_by(F.struct(*AUDIO_FEATURES), "Genre").alias("f")).select("id", "f.*")
    index = build_index(single.withColumnRenamed("id", "similar_id"), AUDIO_FEATURES, ["similar_id"])
    # One more than asked for, as a song is among its own nearest unless k + 1 equal ones come before it.
    others = nearest(index, single, "id", k + 1, digits=9).where("id <> similar_id")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "similar_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "similar_id", "distance")


def similar_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every song, the ones that sound most like it."""
    return similar(read_songs(spark, data_dir), k)
