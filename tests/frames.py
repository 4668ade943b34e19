"""DataFrame and session helpers for testing large-input code paths on small inputs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from soundloom.limits import Limit
from soundloom.sources.summaries import create_small_df


def table(
    spark: SparkSession, points: np.ndarray, element_type: str = "double"
) -> DataFrame:
    """Build an ``(id, vector)`` DataFrame from the rows of a matrix, with ids starting at 0."""
    return create_small_df(
        spark,
        {"id": "bigint", "vector": f"array<{element_type}>"},
        enumerate(points.tolist()),
    )


def session_with_limits(
    spark: SparkSession, settings: dict[Limit, int]
) -> SparkSession:
    """Create a new session configured with the given limits."""
    session = spark.newSession()
    for limit, value in settings.items():
        session.conf.set(limit.key, value)
    return session
