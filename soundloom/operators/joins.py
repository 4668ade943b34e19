"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from soundloom.functions.sql_text import quoted
from soundloom.limits import BROADCAST_BYTES, TASK_ROWS, TILE_ROWS
from soundloom.workspace import materialize

# Maximum number of hot keys to broadcast. If exceeded, all other keys use the smallest listed salt count.
_LISTED_KEYS = 100_000

# Expected sample size for a key with exactly one task's worth of rows.
_SAMPLES_PER_TASK = 100

# Memory overhead per row, in addition to its values.
_ROW_OVERHEAD_BYTES = 16


def size_in_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of the rows, which can exceed both file sizes and plan estimates."""
    row_size_sql = " + ".join(
        _value_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_size_sql}), 0)"
    ).first()[0]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row, or only a few, for each join key.

    A side within the broadcast threshold is broadcast: the dimension, or either side for an inner
    join. Otherwise both are shuffled, and each key that exceeds the per-task row limit is salted
    across as many tasks as it needs. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Either side may be evaluated more than once, so materialize expensive inputs. Pass ``size`` in
    bytes if the dimension, or a superset of it, has already been measured.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    broadcast_limit = BROADCAST_BYTES.of(facts)
    if (size_in_bytes(dimension) if size is None else size) <= broadcast_limit:
        return facts.join(broadcast(dimension), join_keys, how)

    key_hash = xxhash64(*map(quoted, join_keys))
    rows_per_task = TASK_ROWS.of(facts)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    estimated_counts = materialize(
        facts.sample(fraction, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg((count("*") / fraction).alias("rows"))
    )
    n_facts, n_hot_keys = estimated_counts.selectExpr(
        "nvl(sum(rows), 0)", f"count_if(rows > {rows_per_task})"
    ).first()
    if (
        how == "inner"
        and n_facts * _ROW_OVERHEAD_BYTES <= broadcast_limit
        and size_in_bytes(facts) <= broadcast_limit
    ):
        return broadcast(facts).join(dimension, join_keys)
    if not n_hot_keys:
        return facts.join(dimension.hint("merge"), join_keys, how)

    hot_keys = materialize(
        estimated_counts.selectExpr("_key", f"ceil(rows / {rows_per_task}) AS _salts")
        .where("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(_LISTED_KEYS)
    )
    default_salts = (
        hot_keys.agg(F.min("_salts")).first()[0] if n_hot_keys > _LISTED_KEYS else 1
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(broadcast(hot_keys), "_key", "left")
            .withColumn("_salt", expr(salt_sql))
            .drop("_key", "_salts")
        )

    # Equal join keys must have the same data type to produce the same hash.
    cast_keys = {
        key: col(quoted(key)).try_cast(facts.schema[key].dataType) for key in join_keys
    }
    dimension = add_salt(
        dimension.withColumns(cast_keys),
        f"explode(sequence(0L, nvl(_salts, {default_salts}) - 1))",
    )
    # The salt is independent of row order, so a retried task sends each row to the same
    # partition. Including the partition id spreads out exact duplicate rows.
    facts = add_salt(
        facts, f"pmod(xxhash64(*, spark_partition_id()), nvl(_salts, {default_salts}))"
    )
    return facts.join(dimension.hint("merge"), [*join_keys, "_salt"], how).drop("_salt")


def split_by_keys(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with and without a matching key in ``other_df``. A small key set avoids shuffling ``df``."""
    distinct_keys = materialize(other_df.select(quoted(key)).distinct())
    return lookup(df, distinct_keys, key, "left_semi"), lookup(
        df, distinct_keys, key, "left_anti"
    )


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting each hot key into a grid of small tiles.

    Each task joins a bounded number of rows from each side of a key, however skewed the key is.
    Apart from the join keys, the two sides must not share column names.
    """
    join_keys = [quoted(key) for key in on]
    tile_size = max(1, TILE_ROWS.of(left) // 4)
    grid_sizes = materialize(
        left.selectExpr(*join_keys, "true AS _left")
        .union(right.selectExpr(*join_keys, "false"))
        .groupBy(*join_keys)
        .agg(
            expr(f"ceil(count_if(_left) / {tile_size}) AS _rows"),
            expr(f"ceil(count_if(NOT _left) / {tile_size}) AS _columns"),
        )
        .where("_rows * _columns > 1")
    )
    n_tiles = grid_sizes.selectExpr("sum(_rows * _columns)").first()[0]
    if n_tiles is None:
        return left.join(right.hint("merge"), list(on))

    tile_keys = [*on, "_row", "_column"]
    # Set the partition count explicitly, because Spark would base it on the join's small input.
    n_partitions = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_tiles // 64
    )

    def partition_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(df, grid_sizes, on, "left")
            .withColumn(salt_col, expr(f"pmod(xxhash64(*), coalesce({salt_col}s, 1))"))
            .withColumn(
                replica_col,
                expr(f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1))"),
            )
            .drop("_rows", "_columns")
            .repartition(n_partitions, *map(quoted, tile_keys))
        )

    return (
        partition_by_tile(left, "_row", "_column")
        .join(partition_by_tile(right, "_column", "_row").hint("merge"), tile_keys)
        .drop("_row", "_column")
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        variable_size_sql = f"octet_length({value})"
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        variable_size_sql = f"16 + 8L * array_size({value})"
    elif isinstance(kind, (ArrayType, MapType, StructType)):
        variable_size_sql = f"4L * octet_length(to_json({value}))"
    else:
        return "8"
    return f"8 + coalesce({variable_size_sql}, 0)"
