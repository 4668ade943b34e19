"""Standard scaling and Pearson correlation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from soundloom.functions.numbers import deviation
from soundloom.functions.sql_text import double_literal, quoted
from soundloom.functions.vectors import as_vector, unpack_vector, vector_size

# Any double divided by this can be squared without overflow. A power of two keeps the division exact.
_OVERFLOW_SCALE = 2.0**600


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding per-column means and sample standard deviations.

    A column that is constant, or has fewer than two rows, has standard deviation 0 and scales to 0.
    The statistics are inlined as literals, so scaling needs no join and also works on streams.
    """

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit on columns whose values are all finite. Takes one pass, or two if squares overflow."""
        moments = _compute_moments(df, columns, np.ones(len(columns)))
        overflowed = ~np.isfinite(moments).all(axis=0)
        if overflowed.any():
            moments = _compute_moments(
                df, columns, np.where(overflowed, _OVERFLOW_SCALE, 1.0)
            )
        return cls(tuple(columns), *map(tuple, moments.tolist()))

    def scaled(
        self, prefix: str, with_mean: bool = True, with_std: bool = True
    ) -> list[Column]:
        """Return the scaled columns, aliased as ``<prefix><column>``."""
        named_exprs = zip(self._terms(with_mean, with_std), self.columns)
        return [
            F.expr(f"{expr} AS {quoted(prefix + name)}") for expr, name in named_exprs
        ]

    def vector(
        self, output_col: str = "vector", with_mean: bool = True, with_std: bool = True
    ) -> Column:
        """Assemble the scaled columns (z-scores by default) into one vector column."""
        exprs = self._terms(with_mean, with_std)
        return as_vector(F.expr(f"array({', '.join(exprs)})"), output_col, len(exprs))

    def weighted(self, weights: Sequence[float]) -> "Scaler":
        """Return a scaler that weights each column in cosine similarity. Weights must be positive."""
        stddevs = (
            stddev / weight**0.5 for stddev, weight in zip(self.deviations, weights)
        )
        return Scaler(self.columns, self.means, tuple(stddevs))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the statistics to a single-row DataFrame for storage."""
        row = {
            "columns": self.columns,
            "means": self.means,
            "deviations": self.deviations,
        }
        return spark.createDataFrame(pa.Table.from_pylist([row]))

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> "Scaler":
        return cls(
            *map(tuple, stats_df.select("columns", "means", "deviations").first())
        )

    def _terms(self, with_mean: bool, with_std: bool) -> list[str]:
        exprs = []
        for name, mean, stddev in zip(self.columns, self.means, self.deviations):
            expr = f"double({quoted(name)})"
            if with_std and stddev > _OVERFLOW_SCALE:
                # Halve the operands so that subtracting very large values cannot overflow.
                expr = f"{expr} / 2"
                mean = mean / 2
                stddev = stddev / 2
            if with_mean:
                expr = f"({expr} - {double_literal(mean)})"
            if with_std:
                expr = f"{expr} / {double_literal(stddev)}" if stddev else "0D"
            exprs.append(expr)
        return exprs


def standardize(
    df: DataFrame, col: str, with_mean: bool = False, with_std: bool = True
) -> tuple[DataFrame, Scaler]:
    """Scale a vector column in place, with the defaults of MLlib's ``StandardScaler``."""
    element_cols = [f"{col}[{i}]" for i in range(vector_size(df, col))]
    wide_df = df.select("*", *unpack_vector(col, element_cols))
    scaler = Scaler.fit(wide_df, element_cols)
    vector = scaler.vector(col, with_mean, with_std)
    return (
        wide_df.select(
            *[vector if name == col else quoted(name) for name in df.columns]
        ),
        scaler,
    )


def correlation_matrix(df: DataFrame, scaler: Scaler) -> np.ndarray:
    """Compute Pearson correlations between the columns of a ``scaler`` fitted on ``df``.

    This is the covariance of their z-scores, so the entries of a constant column are 0.
    """
    n_cols = len(scaler.columns)
    pairs = list(combinations_with_replacement(range(n_cols), 2))
    z_scores = df.select(scaler.scaled("")).toDF(*[f"z{i}" for i in range(n_cols)])
    n_rows, *products = z_scores.selectExpr(
        "count(*)", *[f"sum(z{i} * z{j})" for i, j in pairs]
    ).first()
    matrix = np.zeros((n_cols, n_cols))
    if n_rows > 1:
        for (i, j), product in zip(pairs, products):
            matrix[i, j] = matrix[j, i] = product / (n_rows - 1)
    return np.clip(matrix, -1.0, 1.0)


def _compute_moments(
    df: DataFrame, columns: Sequence[str], scales: np.ndarray
) -> np.ndarray:
    """Compute column means and standard deviations, using 0 where they are undefined.

    Values are divided by ``scales`` before aggregation, and the results are scaled back.
    """
    names = [f"x{i}" for i in range(len(columns))]
    scaled_df = df.selectExpr(
        *(
            f"{quoted(name)} / {double_literal(scale)}"
            for name, scale in zip(columns, scales)
        )
    )
    moments = scaled_df.toDF(*names).agg(
        F.expr(f"array({', '.join(f'avg({name})' for name in names)})"),
        array(*map(deviation, names)),
    )
    return (
        np.array([[value or 0.0 for value in row] for row in moments.first()]) * scales
    )
