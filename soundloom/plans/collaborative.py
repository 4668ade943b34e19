"""Collaborative filtering recommendations from listening history."""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lit

from soundloom.limits import TASK_ROWS
from soundloom.operators.joins import lookup
from soundloom.operators.products import top_dot_products
from soundloom.operators.ranking import number_rows, top_per_group
from soundloom.schema import MIN_LISTEN_MS
from soundloom.sources.outputs import Output
from soundloom.workspace import materialize

_INTERACTION_KEYS = ["listener_id", "track_id"]

# Target range for the number of interactions per ALS block.
_SMALLEST_BLOCK = 25_000
_LARGEST_BLOCK = 2_000_000


def recommend_with_als(
    plays: DataFrame,
    out_dir: str,
    cutoff: date,
    k: int = 10,
    n_factors: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Recommend ``k`` unheard tracks per listener, training on the listens before ``cutoff``.

    The model is MLlib's ALS for implicit feedback (Hu, Koren and Volinsky, 2008), stored as
    ``listener_factors`` and ``track_factors``. The ``report`` counts the recommendations listened
    to on or after ``cutoff``, for both the model and a popularity baseline.
    """
    listens = plays.where(col("ms_played") >= MIN_LISTEN_MS).dropna(
        subset=_INTERACTION_KEYS
    )
    is_test = expr(f"played_at >= timestamp_ntz'{cutoff}'")
    train_pairs = materialize(
        listens.where(~is_test).select(_INTERACTION_KEYS).distinct()
    )
    test_pairs = listens.where(is_test).select(_INTERACTION_KEYS).distinct()

    # ALS needs ids that fit an int. A track's item index is also its popularity rank.
    tracks = materialize(
        number_rows(
            train_pairs.groupBy("track_id").count(),
            [],
            [desc("count"), "track_id"],
            "item",
        )
    ).drop("count")
    listeners = materialize(
        number_rows(
            train_pairs.groupBy("listener_id").count(), [], ["listener_id"], "user"
        )
    )
    ratings = materialize(
        lookup(
            lookup(train_pairs, tracks, "track_id"),
            listeners.drop("count"),
            "listener_id",
        )
    )

    with Output(plays.sparkSession, out_dir).commit() as version:
        users, items = _fit_als_factors(ratings, n_factors, seed)
        listener_factors = version.write(
            "listener_factors", users.join(listeners, "user").drop("user", "count")
        )
        track_factors = version.write(
            "track_factors", items.join(tracks, "item").drop("item")
        )
        recommendations = version.write(
            "recommendations",
            top_dot_products(
                listener_factors,
                track_factors,
                k,
                query_id="listener_id",
                item_id="track_id",
                exclude=train_pairs,
            ),
        )
        recs_by_method = recommendations.selectExpr(
            *_INTERACTION_KEYS, "'learned' AS method"
        ).union(
            _recommend_popular_tracks(listeners, tracks, ratings, k).selectExpr(
                *_INTERACTION_KEYS, "'most_heard'"
            )
        )
        report = (
            recs_by_method.join(
                test_pairs.withColumn("is_hit", lit(True)), _INTERACTION_KEYS, "left"
            )
            .groupBy("method")
            .agg(
                count("is_hit").alias("n_hits"),
                count_distinct("track_id").alias("n_tracks"),
            )
        )
        version.write("report", report)
    return recommendations


def _fit_als_factors(
    ratings: DataFrame, n_factors: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return ``(user, vector)`` and ``(item, vector)``, whose dot products estimate preference."""
    n_pairs = ratings.count()
    if not n_pairs:
        return tuple(
            ratings.selectExpr(name, "array(0F) AS vector") for name in ("user", "item")
        )
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_blocks = 1 + max(
        min(n_cores - 1, n_pairs // _SMALLEST_BLOCK), n_pairs // _LARGEST_BLOCK
    )
    model = ALS(
        rank=n_factors,
        maxIter=5,
        regParam=0.1,
        implicitPrefs=True,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(ratings.withColumn("rating", lit(1.0)))
    return model.userFactors.toDF("user", "vector"), model.itemFactors.toDF(
        "item", "vector"
    )


def _recommend_popular_tracks(
    listeners: DataFrame, tracks: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each listener's ``k`` most popular unheard tracks, which must rank in the top ``count + k``."""
    # Explode in two steps to bound the array size for listeners with long histories.
    chunk_size = TASK_ROWS.of(listeners)
    max_rank = f"count + {k}"
    candidates = listeners.selectExpr(
        "*", f"explode(sequence(1L, {max_rank}, {chunk_size})) AS first"
    ).selectExpr(
        "listener_id",
        f"explode(sequence(first, least(first + {chunk_size} - 1, {max_rank}))) AS item",
    )
    unheard = candidates.join(ratings, ["listener_id", "item"], "left_anti")
    return lookup(top_per_group(unheard, ["listener_id"], ["item"], k), tracks, "item")
