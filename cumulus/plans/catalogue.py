"""Song catalogue exploration: the stored catalogue, browse filters and their defaults,
free-text search, sorted pages, genre shares, artist leaderboards, feature ranges,
kernel densities and scatter projections.

Catalogue rows are kept as the sheet has them: a song listed under several genres, or a
repeated row, counts once per row everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.dates import complete_partial_date, full_date
from cumulus.functions.text import title_words
from cumulus.operators.density import kernel_density, kernel_density_binned
from cumulus.operators.quantiles import group_quantiles
from cumulus.session import store_path
from cumulus.sources.sinks import read_current, replace_table
from cumulus.sources.tables import table_path

# The catalogue sheet's columns and types.
SONG_SCHEMA = T.StructType([
    T.StructField("Genre", T.StringType()), T.StructField("Title", T.StringType()),
    T.StructField("Artist", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("Album_cover_link", T.StringType()), T.StructField("release_date", T.StringType()),
    T.StructField("release_date_precision", T.StringType()),
    T.StructField("explicit", T.BooleanType()), T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.LongType()), T.StructField("key", T.LongType()),
    T.StructField("mode", T.LongType()), T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()), T.StructField("loudness", T.DoubleType()),
    T.StructField("speechiness", T.DoubleType()), T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()), T.StructField("liveness", T.DoubleType()),
])
AUDIO_FEATURES = ("danceability", "liveness", "energy", "loudness", "speechiness",
                  "acousticness", "instrumentalness")
NUMERIC_VIEW = ("duration_s", "popularity", "danceability", "energy", "loudness", "speechiness",
                "acousticness", "instrumentalness", "liveness")
BROWSE_COLUMNS = ("Genre", "Title", "Artist", "release_date", "explicit", "duration_s",
                  "popularity", "danceability", "energy", "loudness", "speechiness",
                  "acousticness", "instrumentalness", "liveness")


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue sheet with its fixed schema."""
    return spark.read.schema(SONG_SCHEMA).parquet(table_path(data_dir, "songs"))


def catalogue_view(songs: DataFrame, complete_months: bool = False) -> DataFrame:
    """Completed release dates (text and date) and durations in seconds.

    Month-precision dates stay incomplete and have no date unless ``complete_months``,
    which dates them on the first of the month (the text is kept as it is).
    """
    completed = complete_partial_date(F.col("release_date"), F.col("release_date_precision"))
    day = full_date(completed)
    if complete_months:
        month = F.col("release_date_precision") == "month"
        day = F.when(month, full_date(F.concat(completed, F.lit("-01")))).otherwise(day)
    return songs.withColumns({
        "release_date": completed,
        "release_day": day,
        "duration_s": F.col("duration_ms") / F.lit(1000.0),
    })


def catalogue_table(songs: DataFrame) -> DataFrame:
    """The catalogue columns as the song views read them."""
    view = catalogue_view(songs)
    return view.select("Genre", "Title", "Artist", "id", "Album_cover_link", "release_date",
                       "release_day", "release_date_precision", "explicit", "duration_s",
                       "popularity", "key", "mode", "danceability", "energy", "loudness",
                       "speechiness", "acousticness", "instrumentalness", "liveness")


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue as the song views read it; return the stored table."""
    target = store_path(spark, "tables", "catalogue", data_dir)
    replace_table(catalogue_table(read_songs(spark, data_dir)), target)
    return read_current(spark, target)


# ---------------------------------------------------------------- browse filters

def filter_bounds(view: DataFrame) -> DataFrame:
    """Earliest/latest completed date, whole-second duration bounds, number of genres."""
    return view.agg(F.min("release_day").alias("min_release"), F.max("release_day").alias("max_release"),
                    F.floor(F.min("duration_s")).cast("bigint").alias("min_duration_s"),
                    F.ceil(F.max("duration_s")).cast("bigint").alias("max_duration_s"),
                    F.count_distinct("Genre").alias("n_genres"))


def song_filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default bounds of the browse filters over the whole catalogue."""
    return filter_bounds(catalogue_view(read_songs(spark, data_dir)))


def browse(view: DataFrame, date_from=None, date_to=None, genres: Sequence[str] | None = None,
           dur_from=None, dur_to=None, explicit: str = "any", inclusive: bool = False) -> DataFrame:
    """Rows inside the date and duration ranges, in the genres, explicit matching.

    Bounds are strict unless ``inclusive``. Unset bounds default to the catalogue's own
    (one aggregate, as scalar subqueries), so by default rows at either bound and
    month-precision rows are left out; an empty genre list keeps nothing.
    """
    bounds = filter_bounds(view)
    lit = lambda v, c, t: F.lit(v).cast(t) if v is not None else bounds.select(c).scalar()
    above = (lambda c, b: c >= b) if inclusive else (lambda c, b: c > b)
    below = (lambda c, b: c <= b) if inclusive else (lambda c, b: c < b)
    cond = (above(F.col("release_day"), lit(date_from, "min_release", "date"))
            & below(F.col("release_day"), lit(date_to, "max_release", "date"))
            & above(F.col("duration_s"), lit(dur_from, "min_duration_s", "double"))
            & below(F.col("duration_s"), lit(dur_to, "max_duration_s", "double")))
    if genres is not None:
        cond = cond & F.col("Genre").isin(list(genres)) if genres else F.lit(False)
    if explicit in ("true", True):
        cond = cond & F.col("explicit")
    elif explicit in ("false", False):
        cond = cond & ~F.col("explicit")
    elif explicit != "any":
        raise ValueError("explicit must be 'any', 'true' or 'false'")
    return view.filter(cond)


def filter_songs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The browse table filtered by date, genres, duration and explicit flag."""
    view = catalogue_view(read_songs(spark, data_dir))
    return browse(view, **params).select(*BROWSE_COLUMNS)


def genre_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres with display labels and row counts."""
    return (read_songs(spark, data_dir).groupBy(F.col("Genre").alias("genre"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("genre", title_words(F.col("genre")).alias("label"), "n_rows"))


SEARCH_COLUMNS = ("Genre", "Title", "Artist", "release_date")


def search(rows: DataFrame, q: str, columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """Rows where every word of ``q`` occurs in some text column, ignoring case."""
    words = [w.lower() for w in q.split()]
    if not words:
        return rows
    cond = F.lit(True)
    for w in words:
        any_col = F.lit(False)
        for c in columns:
            any_col = any_col | F.coalesce(F.lower(F.col(c)).contains(w), F.lit(False))
        cond = cond & any_col
    return rows.filter(cond)


def song_search(spark: SparkSession, data_dir: str, q: str = "love night") -> DataFrame:
    """Browse rows matching every word of ``q`` in some text column."""
    return search(filter_songs(spark, data_dir), q)


def song_table_page(spark: SparkSession, data_dir: str, order: str = "popularity",
                    descending: bool = True, offset: int = 0, n: int = 10) -> DataFrame:
    """One sorted page of the browse table with each row's position (from 1)."""
    view = catalogue_view(read_songs(spark, data_dir))
    rows = browse(view).select("id", *BROWSE_COLUMNS)
    first = F.desc_nulls_last(order) if descending else F.asc_nulls_last(order)
    keys = [first, F.asc("Title"), F.asc("Artist"), F.asc("Genre"), F.asc("id")]
    page = rows.orderBy(*keys).offset(offset).limit(n)
    pos = (F.row_number().over(Window.orderBy(*keys)) + F.lit(offset)).cast("bigint")
    return page.select(pos.alias("position"), "id", "Genre", "Title", "Artist", "release_date",
                       "popularity", "duration_s")


# ---------------------------------------------------------------- genre shares

def explicit_shares(songs: DataFrame) -> DataFrame:
    """Each genre's explicit rows as a share of all explicit rows, largest first."""
    explicit = songs.filter(F.col("explicit"))
    counts = explicit.groupBy(F.col("Genre").alias("genre")).agg(F.count(F.lit(1)).alias("n_explicit"))
    total = explicit.select(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(F.desc("n_explicit"), F.asc("genre")))
    return counts.select("genre", "n_explicit",
                         (F.col("n_explicit") / total).alias("share"), rank.cast("int").alias("rank"))


def explicit_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of all explicit catalogue rows."""
    return explicit_shares(read_songs(spark, data_dir))


def explicit_rates(songs: DataFrame) -> DataFrame:
    """Within each genre, the fraction of its rows that are explicit."""
    return (songs.groupBy(F.col("Genre").alias("genre"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("explicit"), 1)).alias("n_explicit"))
            .withColumn("rate", F.col("n_explicit") / F.col("n_rows")))


def explicit_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's fraction of explicit rows."""
    return explicit_rates(read_songs(spark, data_dir))


# ---------------------------------------------------------------- leaderboards

def _top(groups: DataFrame, value: str, k: int) -> DataFrame:
    keys = [F.desc_nulls_last(value), F.asc("artist")]
    top = groups.orderBy(*keys).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
                      "artist", value, "n_rows")


def top_artists_by_popularity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Artists by mean popularity over their rows, no minimum song count."""
    groups = read_songs(spark, data_dir).groupBy(F.col("Artist").alias("artist")).agg(
        F.avg("popularity").alias("mean_popularity"), F.count(F.lit(1)).alias("n_rows"))
    return _top(groups, "mean_popularity", k)


def _median_board(songs: DataFrame, approx: bool, k: int, skip_nulls: bool = False) -> DataFrame:
    """Artists by median danceability; one NULL makes an artist's median NULL unless
    ``skip_nulls``, which takes the median of the present values."""
    col, rows = F.col("danceability"), F.count(F.lit(1)).alias("n_rows")
    groups = songs.groupBy(F.col("Artist").alias("artist"))
    if approx:
        groups = groups.agg(F.percentile_approx(col, 0.5, 10000).alias("median"), F.count(col).alias("present"), rows)
    else:
        medians = group_quantiles(songs, "Artist", "danceability").select(F.col("Artist").alias("artist"), F.col("quantile").alias("median"))
        groups = groups.agg(F.count(col).alias("present"), rows).join(medians, "artist", "left")
    complete = F.lit(True) if skip_nulls else F.col("present") == F.col("n_rows")
    return _top(groups.select("artist", F.when(complete, F.col("median")).cast("double").alias("median_danceability"), "n_rows"),
                "median_danceability", k)


def top_artists_by_median_danceability(spark: SparkSession, data_dir: str, k: int = 10,
                                       skip_nulls: bool = False) -> DataFrame:
    """Artists by exact median danceability; one NULL makes an artist's median NULL."""
    return _median_board(read_songs(spark, data_dir), False, k, skip_nulls)


def top_artists_by_median_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """As the exact board, from rank-bounded approximate medians (bounded memory per artist)."""
    return _median_board(read_songs(spark, data_dir), True, k)


# ---------------------------------------------------------------- features

def midranges(songs: DataFrame, features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Minimum, maximum and midpoint of each feature: one aggregate, one row per feature."""
    agg = songs.agg(*[F.min(f).cast("double").alias(f"{f}__min") for f in features],
                    *[F.max(f).cast("double").alias(f"{f}__max") for f in features])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__min").alias("min_value"),
                 F.col(f"{f}__max").alias("max_value")) for f in features])))
    return rows.withColumn("mid_value", (F.col("max_value") - F.col("min_value")) / 2 + F.col("min_value"))


def feature_midranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and midpoint of the seven audio features."""
    return midranges(read_songs(spark, data_dir))


def _numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_view(read_songs(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str, column: str = "duration_s") -> DataFrame:
    """Exact Gaussian kernel density of one numeric column on 512 points."""
    if column not in NUMERIC_VIEW:
        raise ValueError(f"column must be one of {NUMERIC_VIEW}")
    return kernel_density(_numeric(spark, data_dir), column)


def feature_density_binned(spark: SparkSession, data_dir: str, column: str = "duration_s") -> DataFrame:
    """Kernel density of one numeric column from values pre-binned on a fine grid."""
    if column not in NUMERIC_VIEW:
        raise ValueError(f"column must be one of {NUMERIC_VIEW}")
    return kernel_density_binned(_numeric(spark, data_dir), column)


def scatter_columns(view: DataFrame, var1: str = "duration_s", var2: str | None = None,
                    var3: str | None = None) -> DataFrame:
    """One to three distinct eligible numeric columns as var1, var2, var3."""
    chosen = [v for v in (var1, var2, var3) if v is not None]
    if not chosen or len(set(chosen)) != len(chosen) or any(v not in NUMERIC_VIEW for v in chosen):
        raise ValueError(f"choose one to three distinct columns of {NUMERIC_VIEW}")

    def pick(v):
        return F.col(v).cast("double") if v is not None else F.lit(None).cast("double")

    return view.select(pick(var1).alias("var1"), pick(var2).alias("var2"), pick(var3).alias("var3"))


def song_scatter_columns(spark: SparkSession, data_dir: str, var1: str = "duration_s",
                         var2: str | None = None, var3: str | None = None) -> DataFrame:
    """One to three numeric columns as var1..var3 for a scatter view."""
    return scatter_columns(_numeric(spark, data_dir), var1, var2, var3)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("duration_ms", "mode", "key")) -> list[str]:
    """Numeric columns of a schema, minus ``exclude`` (the scatter view's choices)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


# ---------------------------------------------------------------- versions

def _plain(text: Column) -> Column:
    """Lower case, without accents, trimmed, every run of white space as one space."""
    bare = F.arrow_udf(_without_marks, "string")(text)
    return F.trim(F.regexp_replace(F.lower(bare), r"(?U)\s+", " "))


def _without_marks(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_normalize(text, form="NFD"), r"\p{M}", "")


def versions(songs: DataFrame) -> DataFrame:
    """(``id``, ``song_id``, ``versions``): which catalogue entries are one song by one artist.

    Titles count up to the first ``" - "``, ``(`` or ``[``, unless nothing is before it, and artists up to ``" feat. "``; case,
    accents and spacing make no difference. ``song_id`` is the most popular version, the smallest id among equals.
    """
    entries = songs.groupBy("id").agg(F.min_by(F.struct("Title", "Artist", "popularity"), "Genre").alias("s")).select(
        "id", "s.popularity", _plain(F.col("s.Title")).alias("title"), _plain(F.col("s.Artist")).alias("artist"))
    short = F.trim(F.regexp_extract("title", r"(?s)^(.*?)( - |\(|\[|$)", 1))
    entries = entries.select("id", "popularity", F.when(short != "", short).otherwise(F.col("title")).alias("title"),
                             F.substring_index("artist", " feat. ", 1).alias("artist"))
    songs_of = entries.groupBy("title", "artist").agg(
        F.min(F.struct((-F.col("popularity")).alias("p"), "id")).getField("id").alias("song_id"), F.count("*").alias("versions"))
    return entries.join(songs_of, ["title", "artist"]).select("id", "song_id", "versions")


def song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song that every catalogue entry is a version of."""
    return versions(read_songs(spark, data_dir))
