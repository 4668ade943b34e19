"""Tiled matrix computations for pairwise comparisons between two DataFrames.

Comparing vectors one joined row at a time is about a hundred times slower than matrix multiplication.
Rows are therefore grouped into *cells*, each cell is split into *tiles* with a bounded number of rows
from each side, and a *kernel* receives one tile at a time as two Arrow tables. The kernel yields only
the results it needs, so the full set of pairs is never materialized as Spark rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from soundloom.functions.sql_text import arrow_schema, to_ddl
from soundloom.limits import BROADCAST_VECTORS, TILE_ROWS
from soundloom.operators.joins import lookup
from soundloom.sources.summaries import create_small_df
from soundloom.workspace import materialize

Kernel = Callable[..., Iterable[Mapping[str, object]]]

# Target workload per task: a few seconds of shuffle or compute.
_ROWS_PER_TASK = 1_000_000
_COMPARISONS_PER_TASK = 2**31

# In-memory size of the row that describes one cell's tile grid.
_GRID_BYTES = 40


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    output_types: Mapping[str, str],
    links: DataFrame | None = None,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Apply ``kernel(left_rows, right_rows)`` per tile, covering each left-right pair in a cell exactly once.

    Both sides need ``id`` and ``cell`` columns. The kernel yields mappings from the column names in
    ``output_types`` to arrays. ``links`` contains ``(cell, id, linked)`` rows, each identifying a left
    and a right row. Each link is routed to the tile containing that pair and passed to the kernel in a
    third table. If all rows are in one cell, pass their row counts as ``sizes`` to avoid counting them.
    """
    tile_size = TILE_ROWS.of(left)
    with_grid, n_partitions = _plan_tile_grids(
        left, right, sizes, tile_size, 4 * tile_size
    )
    if not n_partitions:
        return create_small_df(left.sparkSession, output_types, [])

    left_rows, right_rows = _assign_tiles(with_grid(left), "id", None), _assign_tiles(
        with_grid(right), None, "id"
    )
    has_links = links is not None
    if has_links:
        link_rows = _assign_tiles(with_grid(links), "id", "linked")
        # Use empty arrays: Spark converts long runs of null arrays to Arrow much more slowly.
        link_rows = link_rows.withColumn("vector", array())
        left_rows = left_rows.unionByName(link_rows, allowMissingColumns=True)

    schema = arrow_schema(output_types)

    def apply_kernel(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        tables = [left_tile, right_tile]
        if has_links:
            is_link = pc.is_valid(left_tile["linked"])
            tables = [
                left_tile.filter(pc.invert(is_link)),
                right_tile,
                left_tile.filter(is_link),
            ]
        results = kernel(*tables) if tables[0].num_rows and tables[1].num_rows else ()
        return _concat_batches(results, schema)

    # toDF assigns new attribute ids, since both sides may derive from the same DataFrame.
    left_tiles, right_tiles = (
        df.toDF(*df.columns)
        .repartition(n_partitions, "cell", "_tile")
        .groupBy("cell", "_tile")
        for df in (left_rows, right_rows)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(
        apply_kernel, to_ddl(output_types)
    )


def map_large_tiles(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    output_types: Mapping[str, str],
    tile_size: int,
) -> DataFrame:
    """Like :func:`map_tiles`, with up to ``tile_size`` rows per side, for kernels that subdivide their tile.

    Right rows keep only their ``id`` and ``vector``. Kernel output is streamed in batches, because
    the results for such a large tile may not fit in memory.
    """
    with_grid, n_partitions = _plan_tile_grids(left, right, None, tile_size, tile_size)
    if not n_partitions:
        return create_small_df(left.sparkSession, output_types, [])
    left_columns = left.columns
    schema = arrow_schema(output_types)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [], []
        for batch in batches:
            sides[0].append(batch.select(left_columns).filter(batch["_is_left"]))
            items = batch.select(["_item", "vector"]).rename_columns(["id", "vector"])
            sides[1].append(items.filter(pc.invert(batch["_is_left"])))
        sides = [
            pa.Table.from_batches(side_batches).combine_chunks()
            for side_batches in sides
        ]
        if sides[0].num_rows and sides[1].num_rows:
            for result in kernel(*sides):
                yield from _concat_batches([result], schema).to_batches()

    left_rows = _assign_tiles(with_grid(left), "id", None).withColumn(
        "_is_left", lit(True)
    )
    right_rows = _assign_tiles(with_grid(right), None, "id").selectExpr(
        "cell", "_tile", "vector", "id AS _item", "false AS _is_left"
    )
    rows = left_rows.unionByName(right_rows, allowMissingColumns=True)
    return (
        rows.repartition(n_partitions, "cell", "_tile")
        .groupBy("cell", "_tile")
        .applyInArrow(apply_kernel, to_ddl(output_types))
    )


def with_single_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", lit(0).cast("bigint"))


def is_broadcastable(df: DataFrame, n_rows: int) -> bool:
    """Return whether :func:`map_cross_join` would broadcast ``df`` as its left side."""
    return n_rows <= BROADCAST_VECTORS.of(df)


def map_cross_join(
    left: DataFrame,
    n_left: int,
    right: DataFrame,
    kernel: Kernel,
    output_types: Mapping[str, str],
) -> DataFrame:
    """Apply ``kernel`` so that each of the ``n_left`` left rows is paired with each right row once.

    A small left side is broadcast, so the right side is scanned without a shuffle. Larger inputs are
    tiled.
    """
    if not n_left:
        return create_small_df(left.sparkSession, output_types, [])
    if not is_broadcastable(left, n_left):
        return map_tiles(
            with_single_cell(left),
            with_single_cell(right),
            kernel,
            output_types,
            sizes=(n_left, right.count()),
        )

    left_table = left.toArrow()
    schema = arrow_schema(output_types)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for result in kernel(left_table, pa.Table.from_batches([batch])):
                    yield from _concat_batches([result], schema).to_batches()

    return right.mapInArrow(apply_kernel, to_ddl(output_types))


def _assign_tiles(
    df: DataFrame, row_key: str | None, column_key: str | None
) -> DataFrame:
    """Assign rows to tiles by hashing each grid axis's key, replicating them along an axis with no key."""
    for axis, key in (("_row", row_key), ("_column", column_key)):
        index_expr = (
            f"pmod(xxhash64({key}), {axis}s)"
            if key
            else f"explode(sequence(0L, {axis}s - 1))"
        )
        df = df.withColumn(axis, expr(index_expr))
    return df.withColumn("_tile", expr("_row * _columns + _column")).drop(
        "_row", "_rows", "_column", "_columns"
    )


def _plan_tile_grids(
    left: DataFrame,
    right: DataFrame,
    sizes: tuple[int, int] | None,
    height: int,
    width: int,
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a function that adds each cell's grid dimensions (``_rows``, ``_columns``), and a partition count.

    Spark would size the partitions by input volume, which is a poor estimate of their compute cost.
    """
    spark = left.sparkSession
    if sizes:
        counts = spark.sql(
            f"VALUES (0L, {sizes[0]}L, {sizes[1]}L) AS counts(cell, n_left, n_right)"
        )
    else:
        combined = left.selectExpr("cell", "true AS is_left").union(
            right.selectExpr("cell", "false")
        )
        counts = materialize(
            combined.groupBy("cell").agg(
                expr("count_if(is_left) AS n_left"),
                expr("count_if(NOT is_left) AS n_right"),
            )
        )
    grids = counts.selectExpr(
        "*", f"ceil(n_left / {height}) AS _rows", f"ceil(n_right / {width}) AS _columns"
    )
    load_exprs = [
        "_rows * _columns",
        "int(_rows * _columns > 1)",
        f"(n_left * _columns + n_right * _rows) / {_ROWS_PER_TASK}",
        f"double(n_left) * n_right / {_COMPARISONS_PER_TASK}",
    ]
    n_tiles, n_split, *task_estimates = grids.selectExpr(
        *(x if sizes else f"nvl(sum({x}), 0)" for x in load_exprs)
    ).first()
    split_cells = grids.where("_rows * _columns > 1").select(
        "cell", "_rows", "_columns"
    )

    def with_grid(df: DataFrame) -> DataFrame:
        if n_split and not sizes:
            return lookup(
                df, split_cells, "cell", "left", n_split * _GRID_BYTES
            ).fillna(1, ["_rows", "_columns"])
        _, n_rows, n_columns = split_cells.first() if n_split else (0, 1, 1)
        return df.selectExpr("*", f"{n_rows}L AS _rows", f"{n_columns}L AS _columns")

    # Allow more partitions than tiles, so that a small number of tiles rarely hash to the same partition.
    return with_grid, int(
        min(
            max(4 * n_tiles - 3, 0),
            max(spark.sparkContext.defaultParallelism, *task_estimates),
        )
    )


def _concat_batches(
    batches: Iterable[Mapping[str, object]], schema: pa.Schema
) -> pa.Table:
    tables = [pa.table(batch, schema=schema) for batch in batches]
    return pa.concat_tables(tables).combine_chunks() if tables else schema.empty_table()
