"""Artist credits, profiles and similarity, derived from the tracks' ``;``-separated artist lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, posexplode

from soundloom.functions.text import parse_artist_names, clean_text
from soundloom.operators.prepare import finite_totals, means_from_totals, split_column
from soundloom.operators.recommend import mean_vectors, similar_items
from soundloom.plans.sound import build_track_vectors
from soundloom.schema import FEATURES
from soundloom.workspace import materialize


def explode_artist_credits(tracks: DataFrame) -> DataFrame:
    """Return one row per artist list entry, including empty entries, with its raw and cleaned name."""
    return (
        split_column(tracks, "artists", ";", "credits")
        .selectExpr("track_id", "size(credits) AS n_credits", "credits")
        .selectExpr(
            "track_id", "n_credits", "posexplode(credits) AS (position, credit)"
        )
        .select(
            "track_id",
            "position",
            "credit",
            clean_text("credit").alias("artist"),
            "n_credits",
        )
    )


def build_artist_profiles(tracks: DataFrame) -> DataFrame:
    """Return each artist's track count, lead credit count, main genre, and mean popularity and features.

    Pre-aggregating by artist and genre reduces even the most prolific artist to a few rows.
    """
    measures = ["popularity", *FEATURES]
    credits = tracks.select(
        posexplode(parse_artist_names()).alias("place", "artist"),
        clean_text("genre").alias("genre"),
        *measures,
    ).withColumn("is_lead", expr("int(place = 0)"))
    return (
        finite_totals(credits, [*measures, "is_lead"], ["artist", "genre"])
        .groupBy("artist")
        .agg(
            expr("sum(n_rows) AS n_tracks"),
            expr("bigint(sum(sum_is_lead)) AS n_lead"),
            expr("min_by(genre, struct(genre IS NULL, -n_rows, genre)) AS main_genre"),
            *means_from_totals(measures),
        )
    )


def find_similar_artists(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar other artists for each artist, by mean feature vector."""
    credits = build_track_vectors(tracks, explode(parse_artist_names()).alias("artist"))
    artist_vectors = materialize(mean_vectors(credits, ["artist"]))
    return similar_items(artist_vectors, None, "artist", k=k).toDF(
        "artist", "rank", "similar_artist", "score"
    )
