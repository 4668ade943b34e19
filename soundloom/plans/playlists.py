"""Recommending and ordering tracks for playlists and listeners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from soundloom.functions.text import lead_artist
from soundloom.operators.joins import lookup
from soundloom.operators.neighbours import most_similar
from soundloom.operators.recommend import build_playlists, get_list_items, mean_vectors
from soundloom.operators.scaling import Scaler
from soundloom.operators.sequencing import order_by_nearest_neighbour, diversify
from soundloom.plans.moods import MoodModel
from soundloom.plans.sound import build_unit_timbre_vectors, build_track_vectors
from soundloom.schema import MIN_LISTEN_MS
from soundloom.workspace import materialize

DEFAULT_MINUTES = 60

_ID_RENAMES = {"query_id": "playlist_id", "item_id": "track_id"}


def playlist_seeds(playlist_tracks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each playlist's distinct tracks to ``vectors``, dropping tracks without a match."""
    return get_list_items(playlist_tracks, vectors, "playlist_id", "track_id")


def continue_playlists(
    tracks: DataFrame,
    playlist_tracks: DataFrame,
    length: int = 20,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Recommend the tracks most similar to each playlist's mean feature vector, excluding its own."""
    vectors = build_track_vectors(tracks, scaler=scaler)
    return build_playlists(vectors, playlist_tracks, "track_id", length=length)


def continue_by_timbre(
    track_timbre: DataFrame, playlist_tracks: DataFrame, length: int = 20
) -> DataFrame:
    """Continue playlists by approximate nearest-neighbour search on timbre, which may miss a few matches.

    Timbre vectors have too many dimensions for an exact search to prune much of a large catalogue.
    """
    vectors = materialize(build_unit_timbre_vectors(track_timbre))
    return build_playlists(
        vectors, playlist_tracks, "track_id", length=length, exact=False
    )


def fill_to_duration(
    tracks: DataFrame, playlists: DataFrame, playlist_tracks: DataFrame
) -> DataFrame:
    """Recommend the most similar tracks until the next would exceed the playlist's ``target_minutes``.

    A playlist that disallows explicit tracks gets only those known to be clean.
    """
    vectors = build_track_vectors(tracks, "duration_ms", "is_explicit")
    seeds = playlist_seeds(playlist_tracks, vectors.select("track_id", "vector"))
    constraints = playlists.selectExpr(
        "playlist_id",
        f"nvl(target_minutes, {DEFAULT_MINUTES}) * 60000L AS target_ms",
        "allow_explicit IS FALSE AS clean_only",
    )
    # Emit clean tracks under both clean_only values so they are candidates for every playlist.
    candidates = vectors.where("duration_ms > 0").withColumn(
        "clean_only",
        expr("explode(if(is_explicit IS FALSE, array(false, true), array(false)))"),
    )
    return most_similar(
        mean_vectors(seeds, ["playlist_id"]).join(constraints, "playlist_id"),
        candidates,
        col("target_ms"),
        **_ID_RENAMES,
        exclude=seeds,
        within="clean_only",
        weight="duration_ms",
    ).selectExpr(
        "playlist_id", "rank AS position", "track_id", "score", "total AS total_ms"
    )


def continue_by_mood(
    tracks: DataFrame, moods: DataFrame, playlist_tracks: DataFrame, length: int = 20
) -> DataFrame:
    """Recommend tracks for each mood in a playlist, with a proportional quota of ``length``, rounded up.

    A single mean vector for a playlist with two distinct moods would represent neither.
    """
    track_moods = materialize(MoodModel.fit(tracks, moods).track_moods(tracks))
    seeds = playlist_seeds(playlist_tracks, track_moods)
    mood_vectors = mean_vectors(seeds, ["playlist_id", "mood_id"]).withColumn(
        "n_seeds", F.sum("n_rows").over(Window.partitionBy("playlist_id"))
    )
    quota = expr(f"({length} * n_rows + n_seeds - 1) div n_seeds")
    return most_similar(
        mood_vectors, track_moods, quota, **_ID_RENAMES, exclude=seeds, within="mood_id"
    )


def continue_with_diversity(
    tracks: DataFrame,
    playlist_tracks: DataFrame,
    length: int = 20,
    pool_size: int = 100,
) -> DataFrame:
    """Recommend tracks by re-ranking each playlist's most similar candidates for diversity."""
    vectors = build_track_vectors(tracks)
    seeds = playlist_seeds(playlist_tracks, vectors)
    playlist_vectors = mean_vectors(seeds, ["playlist_id"])
    candidate_ids = materialize(
        most_similar(
            playlist_vectors, vectors, pool_size, **_ID_RENAMES, exclude=seeds
        ).drop("rank", "score")
    )
    candidates = lookup(candidate_ids, vectors, "track_id")
    return diversify(
        candidates,
        playlist_vectors,
        list_col="playlist_id",
        id_col="track_id",
        picks=length,
    )


def reorder_by_similarity(tracks: DataFrame, playlist_tracks: DataFrame) -> DataFrame:
    """Reorder each playlist by greedy nearest neighbour, starting from its lowest-energy track."""
    seeds = playlist_seeds(playlist_tracks, build_track_vectors(tracks, "energy"))
    return order_by_nearest_neighbour(
        seeds, list_col="playlist_id", id_col="track_id", start_col="energy"
    )


def build_listener_mix(
    tracks: DataFrame, plays: DataFrame, length: int = 20
) -> DataFrame:
    """Recommend the unplayed tracks most similar to each listener's history, one per lead artist.

    The listener's mean vector is weighted by listen count. Any play, however short, excludes a track.
    """
    vectors = build_track_vectors(tracks, lead_artist().alias("lead_artist"))
    play_history = materialize(
        plays.selectExpr(
            "play_id",
            "listener_id",
            "track_id",
            f"ms_played >= {MIN_LISTEN_MS} AS counts",
        )
        .dropna(subset=["listener_id", "track_id"])
        .distinct()
        .groupBy("listener_id", "track_id")
        .agg(count_if("counts").alias("n_listens"))
    )
    listened_vectors = lookup(
        play_history.where("n_listens > 0"), vectors.drop("lead_artist"), "track_id"
    )
    return most_similar(
        mean_vectors(listened_vectors, ["listener_id"], weight="n_listens"),
        vectors,
        length,
        query_id="listener_id",
        item_id="track_id",
        exclude=play_history,
        one_per="lead_artist",
    ).withColumnRenamed("rank", "position")
