"""Arithmetic on ``array<double>`` columns of a known length.

The terms are written out element by element. That keeps them inside generated code, whereas
Spark interprets ``aggregate`` and ``zip_with``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, expr

from soundloom.functions.sql_text import quoted

# Similarities are ranked at this precision, so floating-point error does not affect their order.
SCORE_DECIMALS = 6
SCORE_STEP = 10.0**-SCORE_DECIMALS

_SIZE_KEY = "vector_size"

# Replaces the norm of a zero vector to avoid division by zero. Smaller than any nonzero norm.
_EPSILON = 1e-300


def as_vector(column: Column, name: str, size: int) -> Column:
    """Alias an array column and record its dimension in the column metadata."""
    return column.alias(name, metadata={_SIZE_KEY: size})


def vector_size(df: DataFrame, name: str) -> int:
    """Return a vector column's dimension from its metadata, falling back to reading one row."""
    size = df.schema[name].metadata.get(_SIZE_KEY)
    if size is None:
        row = df.select(array_size(quoted(name))).dropna().first()
        size = row[0] if row else 1
    return size


def _array_expr(terms: Iterable[str]) -> Column:
    return expr(f"array({', '.join(terms)})")


def _elements_sql(name: str, size: int) -> list[str]:
    return [f"double({quoted(name)}[{i}])" for i in range(size)]


def _dot_sql(left: str, right: str, size: int) -> str:
    terms = zip(_elements_sql(left, size), _elements_sql(right, size))
    return "(" + " + ".join(f"{a} * {b}" for a, b in terms) + ")"


def dot(left: str, right: str, size: int) -> Column:
    return expr(_dot_sql(left, right, size))


def squared_distance(left: str, right: str, size: int) -> Column:
    terms = zip(_elements_sql(left, size), _elements_sql(right, size))
    return expr(" + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in terms))


def cosine_score(left: str, right: str, size: int) -> Column:
    """Return the rounded cosine similarity of two vectors, or 0 if either is a zero vector."""
    norm_product = (
        f"sqrt({_dot_sql(left, left, size)}) * sqrt({_dot_sql(right, right, size)})"
    )
    cosine = f"coalesce(try_divide({_dot_sql(left, right, size)}, {norm_product}), 0)"
    return expr(f"round({cosine}, {SCORE_DECIMALS})")


def is_finite_vector(name: str) -> Column:
    """Return true if the vector is non-empty and has no null, NaN or infinite elements."""
    vector = quoted(name)
    # array_contains returns null for an array with a null element and no match.
    return expr(
        f"""
        array_contains({vector}, float('nan')) IS FALSE
        AND array_min({vector}) > float('-inf') AND array_max({vector}) < float('inf')"""
    )


def is_nonzero(name: str) -> Column:
    """Return true if any element is nonzero."""
    return expr(f"array_min({quoted(name)}) != 0 OR array_max({quoted(name)}) != 0")


def normalize_vectors(df: DataFrame, name: str) -> DataFrame:
    """L2-normalize a vector column, leaving zero vectors unchanged."""
    size = vector_size(df, name)
    # Wrap the norm in a generator so it is computed once. The optimizer would inline a plain expression
    # into every element, and the plan would grow by that factor again with each later use of the vector.
    norm = expr(
        f"explode(array(greatest(sqrt({_dot_sql(name, name, size)}), {_EPSILON}D)))"
    )
    unit_vector = as_vector(
        _array_expr(f"{x} / _length" for x in _elements_sql(name, size)), name, size
    )
    return df.withColumn("_length", norm).select(
        *[unit_vector if column == name else quoted(column) for column in df.columns]
    )


def vector_sum(name: str, size: int) -> Column:
    """Compute the element-wise sum of a group's vectors."""
    return _array_expr(f"sum({x})" for x in _elements_sql(name, size))


def vector_mean(name: str, size: int, weight_col: str | None = None) -> Column:
    """Compute the element-wise mean of a group's vectors, optionally weighted by ``weight_col``."""
    if weight_col is None:
        return _array_expr(f"avg({x})" for x in _elements_sql(name, size))
    w = quoted(weight_col)
    return _array_expr(f"sum({x} * {w}) / sum({w})" for x in _elements_sql(name, size))


def vector_variance(name: str, size: int) -> Column:
    """Compute the mean squared distance of a group's vectors from their centroid."""
    return expr(" + ".join(f"var_pop({x})" for x in _elements_sql(name, size)))


def unpack_vector(name: str, columns: Sequence[str]) -> list[Column]:
    """Expand a vector into one column per element, using the given column names."""
    return [
        expr(f"{quoted(name)}[{i}] AS {quoted(alias)}")
        for i, alias in enumerate(columns)
    ]
