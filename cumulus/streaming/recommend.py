"""Recommendations as a stream: links are answered as they arrive against the static
catalogue; a request_id is answered once even if it arrives again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans.catalogue import read_songs
from cumulus.plans.recommend import TRACK_PREFIX, feature_ranges, probes_from_links, recommend, song_index
from cumulus.session import store_path
from cumulus.streaming.common import read_batches, run_to_end, table_stream, write_batch

SCHEMA = ("request_id bigint, id string, title string, artist string, genre_label string, "
          "minutes bigint, cover string, link string, distance double")


def recommend_songs_stream(spark: SparkSession, data_dir: str, prefix: str = TRACK_PREFIX,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Recommendations answered as links arrive, each request once."""
    base = store_path(spark, "streams", "recommend_songs", data_dir)
    songs = read_songs(spark, data_dir)
    ranges, index = feature_ranges(songs), song_index(songs)
    requests = table_stream(spark, data_dir, "song_requests", max_files_per_trigger).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(recommend(songs, index, probes_from_links(batch, ranges), prefix), f"{base}/out", batch_id)

    run_to_end(requests.writeStream.foreachBatch(handle)
               .option("checkpointLocation", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/out", SCHEMA)
