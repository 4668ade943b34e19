"""Track similarity: pairwise scores, nearest neighbours and near-duplicate detection."""

from pyspark.sql import DataFrame

from soundloom.functions.text import clean_text, lead_artist
from soundloom.functions.vectors import cosine_score
from soundloom.operators.cooccurrence import frequent_neighbours
from soundloom.operators.joins import lookup
from soundloom.operators.pairs import cosine_pairs, group_by_similarity
from soundloom.operators.recommend import get_list_items, similar_items
from soundloom.plans.moods import MoodModel
from soundloom.plans.sound import build_timbre_vectors, build_track_vectors
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output
from soundloom.workspace import materialize


def compute_similarity_matrix(tracks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the cosine similarity of every seed to every usable track, in long format."""
    vectors = build_track_vectors(tracks)
    seed_vectors = lookup(
        vectors, seeds.select("track_id").distinct(), "track_id", "left_semi"
    )
    return cosine_pairs(seed_vectors, vectors, id_col="track_id")


def score_album_track_pairs(tracks: DataFrame) -> DataFrame:
    """Return the cosine similarity of each pair of tracks with the same album and lead artist."""
    block_keys = {"lead_artist": lead_artist(), "album": clean_text("album")}
    vectors = materialize(
        build_track_vectors(tracks.withColumns(block_keys), *block_keys).dropna(
            subset=list(block_keys)
        )
    )
    return cosine_pairs(vectors, id_col="track_id", block_cols=list(block_keys))


def find_similar_by_timbre(
    track_timbre: DataFrame, seeds: DataFrame, k: int = 10
) -> DataFrame:
    """Return each seed's ``k`` nearest neighbours by timbre."""
    return similar_items(build_timbre_vectors(track_timbre), seeds, "track_id", k=k)


def find_similar_in_mood(
    tracks: DataFrame, moods: DataFrame, seeds: DataFrame, k: int = 10
) -> DataFrame:
    """Return each seed's ``k`` nearest neighbours within its mood, flagging those in its overall top ``k``."""
    track_moods = materialize(MoodModel.fit(tracks, moods).track_moods(tracks))
    overall_top_k = similar_items(track_moods, seeds, "track_id", k=k)
    return (
        similar_items(track_moods, seeds, "track_id", k=k, cluster_col="mood_id")
        .join(
            overall_top_k.selectExpr("seed_id", "track_id", "true AS top"),
            ["seed_id", "track_id"],
            "left",
        )
        .selectExpr(
            "seed_id",
            "rank",
            "track_id",
            "mood_id",
            "score",
            "top IS TRUE AS in_overall_top",
        )
    )


def build_track_neighbours(tracks: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Store and return ``k`` approximate nearest neighbours per track. A few true neighbours may be missed."""
    neighbours = similar_items(
        build_track_vectors(tracks), None, "track_id", k=k, exact=False
    )
    with Output(tracks.sparkSession, out_dir).commit() as version:
        return version.write(
            "neighbours", neighbours.toDF("track_id", "rank", "neighbour_id", "score")
        )


def find_near_duplicate_recordings(
    track_timbre: DataFrame, min_score: float = 0.95
) -> DataFrame:
    """Return all pairs of recordings with a timbre similarity of at least ``min_score``."""
    return cosine_pairs(
        build_timbre_vectors(track_timbre, widen=False),
        id_col="track_id",
        min_score=min_score,
    )


def group_duplicate_recordings(
    track_timbre: DataFrame, min_score: float = 0.95
) -> DataFrame:
    """Group remasters of the same recording as connected components of near-duplicate timbres."""
    return group_by_similarity(
        build_timbre_vectors(track_timbre, widen=False),
        id_col="track_id",
        min_score=min_score,
    )


def find_new_recording_duplicates(
    track_timbre: DataFrame, tracks: DataFrame, min_score: float = 0.9
) -> DataFrame:
    """Match recordings that are not in the catalogue to near-duplicates that are.

    The search is approximate and may miss a few pairs that score close to ``min_score``.
    """
    catalog_ids = tracks.selectExpr("track_id", "true AS is_stored")
    vectors = materialize(
        build_timbre_vectors(track_timbre).join(catalog_ids, "track_id", "left")
    )
    new_vectors = vectors.where("is_stored IS NULL")
    stored_vectors = vectors.where("is_stored")
    pairs = cosine_pairs(
        new_vectors, stored_vectors, id_col="track_id", min_score=min_score, exact=False
    )
    return pairs.toDF("new_id", "stored_id", "score")


def playlist_cooccurrence(
    playlist_tracks: DataFrame, tracks: DataFrame, k: int = 10
) -> DataFrame:
    """Return each track's top ``k`` neighbours by playlist co-occurrence, with their audio similarity."""
    vectors = build_track_vectors(tracks)
    entries = get_list_items(
        playlist_tracks, vectors.select("track_id"), "playlist_id", "track_id"
    )
    neighbours = materialize(frequent_neighbours(entries, "playlist_id", "track_id", k))
    sound_score = cosine_score("vector", "other", len(FEATURES)).alias("sound_score")
    return (
        lookup(neighbours, vectors.toDF("neighbour_id", "other"), "neighbour_id")
        .join(vectors, "track_id")
        .select(*neighbours.columns, sound_score)
    )
