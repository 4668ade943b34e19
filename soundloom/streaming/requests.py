"""Generate playlists of similar tracks from a stream of free-text song requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from soundloom.operators.cells import Cells
from soundloom.operators.joins import lookup
from soundloom.operators.neighbours import index_items
from soundloom.operators.recommend import similar_items
from soundloom.plans.matching import (
    join_best_matches,
    build_request_keys,
    build_song_keys,
)
from soundloom.plans.sound import build_track_vectors
from soundloom.sources.outputs import Output, Version
from soundloom.streaming.sinks import BatchLog
from soundloom.workspace import materialize

_BATCH_LOG = BatchLog()


def start_song_requests(
    requests: DataFrame,
    tracks: DataFrame,
    out_dir: str,
    interval: str | None = None,
    length: int = 10,
) -> StreamingQuery:
    """Match each request to a usable track exactly once, and build a playlist of the most similar tracks.

    The catalogue's song keys, vectors and index are saved on the first run, so micro-batches do not
    recompute them. Each song is searched once per micro-batch, however many listeners request it.
    """

    def build_catalog(version: Version) -> None:
        catalog = build_track_vectors(tracks, "title", "artists", "popularity")
        version.write("songs", build_song_keys(catalog))
        index_items(catalog, "track_id").save(version)

    catalog_version = Output(tracks.sparkSession, f"{out_dir}/catalog").build_once(
        "fixed", build_catalog
    )
    songs = catalog_version.read("songs")
    index = Cells.load(catalog_version)
    vectors = index.items.selectExpr("id AS track_id", "vector")

    def transform_batch(batch: DataFrame) -> dict[str, DataFrame]:
        matched = join_best_matches(batch, songs)
        similar_tracks = materialize(
            similar_items(vectors, matched, "track_id", k=length, index=index)
        )
        playlists = lookup(
            matched.selectExpr("request_id", "track_id AS seed_id"),
            similar_tracks,
            "seed_id",
        )
        return {
            "playlists": playlists.selectExpr(
                "request_id", "rank AS position", "seed_id", "track_id", "score"
            ),
            "unmatched": matched.where("track_id IS NULL").select(
                "request_id", "title", "artist"
            ),
        }

    return _BATCH_LOG.start(
        build_request_keys(requests), transform_batch, out_dir, interval
    )


def read_request_playlists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``(request_id, position, seed_id, track_id, score)`` for the requests matched so far."""
    return _BATCH_LOG.read(spark, out_dir, "playlists")


def read_unmatched_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the requests that matched no usable track, with their normalized ``title`` and ``artist``."""
    return _BATCH_LOG.read(spark, out_dir, "unmatched")
