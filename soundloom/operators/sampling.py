"""Bounded sampling used only to speed up searches. Results never depend on the sample."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from soundloom.functions.matrices import to_matrix
from soundloom.functions.sql_text import quoted


def row_hash_fraction(seed: int) -> Column:
    """Hash a row's values to a pseudo-random number in [0, 1), independent of row position."""
    return expr(f"pmod(xxhash64({seed}, *), {2**52}) / {2**52}")


def sample_vectors(
    df: DataFrame, col: str, n_rows: int, sample_size: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about ``sample_size`` of ``n_rows`` rows and return the distinct vectors and their counts.

    The sample and its order do not depend on how ``df`` is partitioned.
    """
    vector = quoted(col)
    sample = (
        df.select(vector, row_hash_fraction(seed).alias("_draw"))
        .where(F.col("_draw") < sample_size / max(n_rows, 1))
        .groupBy(vector)
        .agg(count("*").alias("_times"))
        .orderBy(xxhash64(vector))
        .limit(2 * sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        return np.empty((0, 0)), np.empty(0)
    return to_matrix(sample[col]), sample["_times"].to_numpy().astype(float)
