"""Publish playlists as JSON documents for the web app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from soundloom.operators.joins import lookup
from soundloom.sources.filesystem import escape_glob
from soundloom.sources.outputs import Output

DOCUMENT_SCHEMA = """
    playlist_id bigint,
    playlist_name string,
    entries array<struct<track_id: bigint, title: string, artists: string, duration_ms: bigint>>"""

# Sort key: slot, then added_at (both nulls last), then track_id.
_ENTRY_ORDER = "struct(slot IS NULL, slot, added_at IS NULL, added_at, track_id)"


def publish_playlists(
    playlists: DataFrame, playlist_tracks: DataFrame, tracks: DataFrame, out_dir: str
) -> None:
    """Write a new output version with one document per playlist, listing its tracks in order.

    Tracks missing from the catalogue are dropped. Each document is a single row, so the longest
    playlist must fit in one task's memory.
    """
    distinct_entries = playlist_tracks.select(
        "playlist_id", "track_id", "slot", "added_at"
    ).distinct()
    entries = lookup(
        distinct_entries,
        tracks.select("track_id", "title", "artists", "duration_ms"),
        "track_id",
    )
    entries = entries.selectExpr(
        "playlist_id",
        f"{_ENTRY_ORDER} AS place",
        "struct(track_id, title, artists, duration_ms) AS entry",
    )
    entries_by_playlist = entries.groupBy("playlist_id").agg(
        expr("sort_array(collect_list(struct(place, entry))).entry AS entries")
    )
    documents = playlists.join(entries_by_playlist, "playlist_id", "left").selectExpr(
        "playlist_id", "playlist_name", "nvl(entries, array()) AS entries"
    )
    with Output(playlists.sparkSession, out_dir).commit() as version:
        documents.write.json(version.path("documents"), ignoreNullFields=False)


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the playlist documents from the latest committed version."""
    path = Output(spark, out_dir).latest().path("documents")
    return spark.read.json(escape_glob(path), schema=DOCUMENT_SCHEMA, mode="FAILFAST")


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one summary row per document for validation. ``total_ms`` is null on bigint overflow."""
    return documents.selectExpr(
        "playlist_id",
        "playlist_name",
        "bigint(size(entries)) AS n_entries",
        "aggregate(entries.duration_ms, 0L, (total, ms) -> try_add(total, nvl(ms, 0))) AS total_ms",
        "array_join(cast(entries.track_id AS array<string>), ',') AS track_ids",
        "get(entries, 0).title AS first_title",
    )
