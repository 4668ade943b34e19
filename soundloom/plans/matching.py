"""Matching songs by title and artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from soundloom.functions.text import parse_artist_names, clean_text
from soundloom.functions.typos import is_one_edit_apart, deletion_hashes
from soundloom.operators.joins import lookup
from soundloom.workspace import materialize

# Wildcard join key for requests without an artist. Cleaned names are never empty, so it cannot collide.
_ANY_ARTIST = ""


def group_rereleases(tracks: DataFrame) -> DataFrame:
    """Return each track's canonical version and the number of versions of its song.

    Versions share a normalised title and set of artists. A track with no title or no artists
    forms its own group.
    """
    songs = tracks.select(
        "track_id",
        "popularity",
        clean_text("title").alias("title"),
        array_join(sort_array(parse_artist_names()), ";").alias("names"),
    )
    duplicate_groups = materialize(
        songs.where("title IS NOT NULL AND names != ''")
        .groupBy("title", "names")
        .agg(
            _most_popular_track_id().alias("canonical_id"),
            count("*").alias("n_versions"),
        )
        .where("n_versions > 1")
    )
    return lookup(songs, duplicate_groups, ["title", "names"], "left").selectExpr(
        "track_id",
        "nvl(canonical_id, track_id) AS canonical_id",
        "nvl(n_versions, 1) AS n_versions",
        "nvl(canonical_id = track_id, true) AS is_canonical",
    )


def build_song_keys(tracks: DataFrame) -> DataFrame:
    """Build each track's ``(title, artist)`` join keys: one per artist, plus the wildcard."""
    artists = array_append(coalesce(parse_artist_names(), array()), _ANY_ARTIST)
    return tracks.select(
        "track_id",
        "popularity",
        clean_text("title").alias("title"),
        explode(artists).alias("artist"),
    )


def build_request_keys(requests: DataFrame) -> DataFrame:
    """Build one ``(request_id, title, artist)`` row per request, to join with :func:`build_song_keys`."""
    return requests.select(
        "request_id",
        clean_text("title_text").alias("title"),
        coalesce(clean_text("artist_text"), lit(_ANY_ARTIST)).alias("artist"),
    ).dropDuplicates(["request_id"])


def join_best_matches(request_keys: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Add the most popular ``track_id`` matching each row's title and artist, and ``n_matches``.

    Tracks are aggregated to one row per key before the join, which avoids row explosion when
    many tracks and many requests share a title.
    """
    join_keys = ["title", "artist"]
    matches = materialize(
        lookup(
            song_keys,
            request_keys.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(_most_popular_track_id().alias("track_id"), count("*").alias("n_matches"))
    )
    return lookup(request_keys, matches, join_keys, "left").fillna(0, "n_matches")


def match_requests(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Match each free-text request to a track: ``(request_id, track_id, n_matches, status)``."""
    return join_best_matches(
        materialize(build_request_keys(requests)), build_song_keys(tracks)
    ).selectExpr(
        "request_id",
        "track_id",
        "n_matches",
        "CASE n_matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status",
    )


def correct_requests(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Fuzzy-match unmatched requests whose title has one typo: ``(request_id, track_id, n_matches)``.

    A typo is a substitution, deletion, insertion or transposition. Titles one edit apart are equal
    after deleting at most one character from each, so joining on these deletion variants finds
    every match without a cross join of requests and titles.
    """
    join_keys = ["title", "artist"]
    song_keys = build_song_keys(tracks)
    unmatched = materialize(
        join_best_matches(materialize(build_request_keys(requests)), song_keys)
        .where("n_matches = 0")
        .select("request_id", *join_keys)
    )
    queries = materialize(
        unmatched.where("title IS NOT NULL")
        .select(*join_keys)
        .distinct()
        .toDF("typed", "artist")
    )
    best_tracks = song_keys.groupBy(*join_keys).agg(
        _most_popular_track_id().alias("track_id"),
        F.max("popularity").alias("popularity"),
        count("*").alias("n"),
    )
    corrections = _find_single_edit_pairs(
        queries.select("typed"), tracks.select(clean_text("title")).dropna()
    )
    corrected_queries = materialize(lookup(queries, corrections, "typed"))
    matches = materialize(
        lookup(best_tracks, corrected_queries, join_keys)
        .groupBy(col("typed").alias("title"), "artist")
        .agg(_most_popular_track_id().alias("track_id"), F.sum("n").alias("n_matches"))
    )
    return lookup(unmatched, matches, join_keys).drop(*join_keys)


def _find_single_edit_pairs(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(typed, title)`` pairs one edit apart. Variant rows hold a surrogate id instead of the text."""
    queries, titles = (
        materialize(
            df.distinct()
            .toDF(name)
            .withColumn(f"{name}_number", monotonically_increasing_id())
        )
        for df, name in ((queries, "typed"), (titles, "title"))
    )
    query_variants, title_variants = (
        df.select(f"{name}_number", explode(deletion_hashes(name)).alias("form"))
        for df, name in ((queries, "typed"), (titles, "title"))
    )
    candidates = materialize(
        lookup(title_variants, materialize(query_variants), "form")
        .drop("form")
        .distinct()
    )
    pairs = lookup(lookup(candidates, queries, "typed_number"), titles, "title_number")
    return materialize(
        pairs.where(is_one_edit_apart("typed", "title")).select("typed", "title")
    )


def _most_popular_track_id() -> Column:
    """Aggregate to the most popular track id. Null popularity ranks last; ties go to the lowest id."""
    return expr("max_by(track_id, struct(popularity, ~track_id))")
