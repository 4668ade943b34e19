"""Helpers for inspecting, transforming and aggregating columns.

Column names are treated literally, so names with dots or spaces need no quoting. Inside SQL
expressions, quote them with backticks as usual.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lower, split

from soundloom.functions.numbers import finite_or_null
from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import as_vector
from soundloom.sources.summaries import create_small_df

INVALID_POLICIES = ("error", "skip", "keep")


def schema_report(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame of ``(position, name, data_type, nullable)``."""
    schema = {
        "position": "int",
        "name": "string",
        "data_type": "string",
        "nullable": "boolean",
    }
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema)
    ]
    return create_small_df(df.sparkSession, schema, rows)


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select columns by name, or select and rename them with a mapping from old to new names."""
    name_pairs = (
        columns.items() if isinstance(columns, Mapping) else zip(columns, columns)
    )
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in name_pairs]
    )


def derive_columns(
    df: DataFrame, exprs: Mapping[str, str], where: str | None = None
) -> DataFrame:
    """Add columns from SQL expressions, each of which may reference earlier ones, then filter."""
    for name, expression in exprs.items():
        df = df.withColumn(name, expr(expression))
    return df.where(where) if where else df


def split_column(
    df: DataFrame, col: str, pattern: str, output_col: str | None = None
) -> DataFrame:
    """Split a string column on a regex, keeping empty tokens, including trailing ones."""
    return df.withColumn(output_col or col, split(quoted(col), pattern))


def lower_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lowercase string columns using full Unicode case mapping."""
    return df.withColumns({name: lower(quoted(name)) for name in cols})


def round_columns(df: DataFrame, cols: Sequence[str], scale: int = 0) -> DataFrame:
    """Round to ``scale`` places. Ties in the decimal representation round away from zero."""
    return df.withColumns(
        {name: expr(f"round({quoted(name)}, {scale})") for name in cols}
    )


def assemble_vector(
    df: DataFrame,
    cols: Sequence[str],
    output_col: str = "features",
    on_invalid: str = "error",
) -> DataFrame:
    """Pack numeric columns, in order, into one ``array<double>`` column.

    Null and NaN are invalid: ``error`` fails the job on one, ``skip`` drops the row and ``keep``
    writes NaN in its place.
    """
    if on_invalid not in INVALID_POLICIES:
        raise ValueError(
            f"on_invalid must be one of {INVALID_POLICIES}, not {on_invalid!r}"
        )
    values = [f"coalesce(double({quoted(name)}), double('nan'))" for name in cols]
    is_invalid = " OR ".join(f"isnan({value})" for value in values)
    vector = f"array({', '.join(values)})"
    if on_invalid == "skip":
        df = df.where(f"NOT ({is_invalid})")
    elif on_invalid == "error":
        vector = f"if({is_invalid}, raise_error('Cannot assemble a null or NaN value'), {vector})"
    return df.drop(output_col).select(
        "*", as_vector(expr(vector), output_col, len(cols))
    )


def finite_totals(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the sum and count of each column's finite values, per group.

    Unlike means, totals can be rolled up to a coarser grain; see :func:`means_from_totals`.
    """
    totals = [
        expr(f"{agg_func}({quoted(name)}) AS {quoted(f'{agg_func}_{name}')}")
        for name in cols
        for agg_func in ("sum", "count")
    ]
    return (
        df.withColumns({name: finite_or_null(name) for name in cols})
        .groupBy(*map(quoted, group_cols))
        .agg(count("*").alias("n_rows"), *totals)
    )


def means_from_totals(cols: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for ``mean_<column>`` over :func:`finite_totals` output."""
    return [
        expr(
            f"try_divide(sum({quoted(f'sum_{name}')}), sum({quoted(f'count_{name}')}))"
            f" AS {quoted(f'mean_{name}')}"
        )
        for name in cols
    ]


def column_means(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``mean_<column>``, overall or per group.

    A null, NaN or infinite value is excluded only from its own column's mean.
    """
    means = [expr(f"avg({quoted(name)}) AS {quoted(f'mean_{name}')}") for name in cols]
    return (
        df.withColumns({name: finite_or_null(name) for name in cols})
        .groupBy(*map(quoted, group_cols))
        .agg(count("*").alias("n_rows"), *means)
    )


def cluster_profile(
    df: DataFrame, cluster_col: str, cols: Sequence[str], scale: int = 4
) -> DataFrame:
    """Return the row count and rounded column means of each cluster."""
    profile = column_means(df, cols, [cluster_col])
    return round_columns(profile, [f"mean_{name}" for name in cols], scale)
