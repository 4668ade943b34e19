"""A two-level prefix sum ordered by an integer column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import call_function, coalesce, col, expr, greatest

from soundloom.llm.documents import hint_hash_join

# Positions per band. A window partition holds either one band or one row per band, so with 2^40
# positions it has at most about a million rows.
BAND_SIZE = 2**20


def exclusive_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    band: int = BAND_SIZE,
    **aggs: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; the first row gets null.

    ``aggs`` maps each output column name to a function (``sum`` or ``max``) and an input column.
    ``order_col`` must hold integers that are unique within a group. Each fixed-width band of its
    values is scanned independently and then combined with the aggregates of preceding bands. Unlike
    range partitioning, this does not require sampling the data.
    """

    def aggregate(name: str, value_col: str) -> Column:
        return call_function(aggs[name][0], col(value_col))

    def preceding_window(partition_by: Sequence[str], order_by: str):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine_levels(name: str) -> Column:
        function, value_col = aggs[name]
        carry = col(name)
        in_band = aggregate(name, value_col).over(
            preceding_window(band_keys, order_col)
        )
        combined = carry + in_band if function == "sum" else greatest(carry, in_band)
        return coalesce(combined, carry, in_band).alias(name)

    band_keys = [*group_cols, "_band"]
    banded = df.withColumn("_band", expr(f"{order_col} div {band}"))
    band_prefixes = (
        banded.groupBy(*band_keys)
        .agg(
            *(
                aggregate(name, value_col).alias(name)
                for name, (_, value_col) in aggs.items()
            )
        )
        .select(
            *band_keys,
            *(
                aggregate(name, name)
                .over(preceding_window(group_cols, "_band"))
                .alias(name)
                for name in aggs
            ),
        )
    )
    return banded.join(hint_hash_join(band_prefixes), band_keys).select(
        *df.columns, *map(combine_levels, aggs)
    )
