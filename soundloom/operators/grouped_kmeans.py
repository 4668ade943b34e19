"""Per-group k-means that scales to any number and size of groups.

The models are stored in a DataFrame. Each iteration joins the rows to their group's centres and
aggregates, so neither a whole group nor the full set of models has to fit on one node.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size, when

from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import squared_distance, vector_mean, vector_size
from soundloom.operators.joins import lookup, size_in_bytes
from soundloom.operators.lloyd import MAX_ITERATIONS, TOLERANCE, TRIES
from soundloom.operators.prepare import project
from soundloom.operators.ranking import top_per_group
from soundloom.workspace import materialize

_MODEL_KEY_COLUMNS = ["key", "attempt"]


def fit_per_group(
    df: DataFrame, col: str, group_col: str, k: int, seed: int = 42
) -> DataFrame:
    """Fit ``k`` centres to each non-null group and return ``(<group_col>, centres)``.

    A group with fewer distinct vectors gets one centre for each. Every group gets several independent
    k-means++ initializations drawn from all its rows. Each is refined on all rows until it converges
    or reaches 20 iterations, and the model with the lowest cost is kept.
    """
    aliases = {group_col: "key", col: "vector", "_hash": "hash"}
    points = materialize(
        project(df.selectExpr("*", f"xxhash64({seed}, *) AS _hash"), aliases).where(
            "key IS NOT NULL"
        )
    )
    points = points.withColumn("attempt", expr(f"explode(sequence(1, {TRIES}))"))
    models, converged = _init_centres(points, k), []
    max_bytes = size_in_bytes(models)
    for _ in range(MAX_ITERATIONS):
        updated = materialize(
            _update_centres(
                lookup(
                    points,
                    models.select(*_MODEL_KEY_COLUMNS, "centres"),
                    _MODEL_KEY_COLUMNS,
                    size=max_bytes,
                )
            )
        )
        converged.append(updated.where("settled"))
        models = updated.where("NOT settled")
        if models.isEmpty():
            break
    best_models = top_per_group(
        reduce(DataFrame.union, converged, models), ["key"], ["cost", "attempt"], 1
    )
    return best_models.select("key", "centres").toDF(group_col, "centres")


def assign_per_group(
    df: DataFrame, col: str, group_col: str, models: DataFrame
) -> DataFrame:
    """Add ``cluster`` and the squared ``distance`` to each row, using its group's :func:`fit_per_group` model."""
    return lookup(df, models, group_col).select("*", _nearest(df, col)).drop("centres")


def _nearest(df: DataFrame, col: str) -> Column:
    distance_sql = " + ".join(
        f"pow({quoted(col)}[{i}] - centre[{i}], 2)" for i in range(vector_size(df, col))
    )
    scored_centres_sql = f"transform(centres, (centre, i) -> struct({distance_sql} AS distance, i AS cluster))"
    return expr(f"inline(array(array_min({scored_centres_sql})))")


def _init_centres(points: DataFrame, k: int) -> DataFrame:
    """Initialize each model with k-means++, sampling one centre at a time weighted by squared distance."""
    scored = points.selectExpr(
        "*", "1D AS distance", "cast(array() AS array<array<double>>) AS centres"
    )
    for step in range(k):
        exponential_sql = (
            f"-ln((pmod(xxhash64(hash, attempt, {step}), {2**52}) + 0.5D) / {2**52})"
        )
        centre_sql = f"min_by(vector, try_divide({exponential_sql}, distance))"
        models = materialize(
            scored.groupBy(*_MODEL_KEY_COLUMNS).agg(
                expr(
                    f"array_compact(array_append(first(centres), {centre_sql})) AS centres"
                )
            )
        )
        if step + 1 < k:
            scored = lookup(points, models, _MODEL_KEY_COLUMNS).select(
                "*", _nearest(points, "vector")
            )
    return models


def _update_centres(points: DataFrame) -> DataFrame:
    """Run one Lloyd iteration. A model with an empty cluster keeps its centres and is marked as converged."""
    n_dims = vector_size(points, "vector")
    clusters = (
        points.select("*", _nearest(points, "vector"))
        .groupBy(*_MODEL_KEY_COLUMNS, "centres", "cluster")
        .agg(
            vector_mean("vector", n_dims).alias("mean"), F.sum("distance").alias("cost")
        )
        .withColumn("centre", expr("centres[cluster]"))
    )
    has_all_clusters = count("*") == size("centres")
    means = expr("sort_array(collect_list(struct(cluster, mean))).mean")
    return (
        clusters.groupBy(*_MODEL_KEY_COLUMNS, "centres")
        .agg(
            when(has_all_clusters, means).otherwise(F.col("centres")).alias("moved"),
            F.sum("cost").alias("cost"),
            (
                ~has_all_clusters
                | (F.max(squared_distance("mean", "centre", n_dims)) <= TOLERANCE**2)
            ).alias("settled"),
        )
        .select(*_MODEL_KEY_COLUMNS, F.col("moved").alias("centres"), "cost", "settled")
    )
