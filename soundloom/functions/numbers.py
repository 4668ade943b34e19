"""Numeric expressions that distinguish finite values from null, NaN and infinity."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from soundloom.functions.sql_text import quoted


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so the second comparison also rejects NaN.
    return f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"


def all_finite(*names: str) -> Column:
    """Return true where every named column is finite, and false or null otherwise."""
    return expr(" AND ".join(map(_is_finite_sql, names)))


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing non-finite values with null."""
    return expr(f"if({_is_finite_sql(name)}, double({quoted(name)}), NULL)")


def deviation(name: str) -> Column:
    """Compute a group's sample standard deviation: exactly 0 if constant, null for fewer than two values.

    Merging partial variances can leave a tiny positive result for a constant column, and dividing
    by it would amplify floating-point error into large z-scores.
    """
    value = quoted(name)
    return expr(f"stddev_samp({value}) * if(min({value}) = max({value}), 0, 1)")
