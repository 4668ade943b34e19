"""Skew-resistant ranks and running totals that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from soundloom.functions.sql_text import quoted
from soundloom.operators.joins import lookup
from soundloom.workspace import materialize


def first_rows(
    df: DataFrame, n: int = 1, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows. Without ``order_by``, the result depends on read order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``output_col`` if given.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each
    partition to ``n`` rows per group before the shuffle, so large groups do not cause skew.
    """
    rank_col = output_col or "_place"
    window = Window.partitionBy(*map(quoted, group_cols)).orderBy(*order_by)
    top = df.withColumn(rank_col, row_number().over(window)).where(
        f"{quoted(rank_col)} <= {n}"
    )
    return top if output_col else top.drop(rank_col)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    return running_totals(df, group_cols, order_by, {output_col: value})


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running total column for each entry in ``values``, named after its key.

    Rows are range-partitioned. Each partition is summed independently, then offset by the total of
    the preceding partitions. ``group_cols`` may be empty, but its columns must not contain nulls.
    """
    group_keys = [quoted(name) for name in group_cols]
    # Range bounds are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.sum(F.sum(value)).over(offset_window).alias(name)
        for name, value in values.items()
    ]
    offsets = materialize(
        partitioned.groupBy(*group_keys, "_range").agg(
            struct(*offset_exprs).alias("_offsets")
        )
    )
    running_window = (
        Window.partitionBy(*group_keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        (
            coalesce(col("_offsets")[name], lit(0)) + F.sum(value).over(running_window)
        ).alias(name)
        for name, value in values.items()
    )
    return lookup(partitioned, offsets, [*group_cols, "_range"]).select(
        *map(quoted, df.columns), *totals
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a bigint ``row_number`` that scales to groups of any size."""
    return running_total(df, group_cols, order_by, lit(1), output_col)


def average_ranks(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Replace non-null numeric columns with their ranks, giving ties their average rank.

    Only distinct values are sorted, so even a very frequent value adds just one row to the sort.
    """
    row_id = quoted(id_col)
    values = ", ".join(f"double({quoted(name)})" for name in cols)
    unpivoted = df.selectExpr(
        row_id, f"posexplode(array({values})) AS (_column, _value)"
    )
    counts = materialize(unpivoted.groupBy("_column", "_value").count())
    ranks = materialize(
        running_total(counts, ["_column"], ["_value"], col("count"), "last").selectExpr(
            "_column", "_value", "last - (count - 1) / 2 AS _rank"
        )
    )
    pivot_exprs = [
        expr(f"max(if(_column = {i}, _rank, NULL)) AS {quoted(name)}")
        for i, name in enumerate(cols)
    ]
    return (
        lookup(unpivoted, ranks, ["_column", "_value"])
        .groupBy(row_id)
        .agg(*pivot_exprs)
    )
