"""Batch nearest-neighbour search by cosine similarity.

Three strategies give the same exact results, and one is chosen based on the input sizes:

* a small set of queries is broadcast, and the items are scanned once;
* two medium-sized inputs are compared by brute force, tile by tile;
* large inputs use the index in :mod:`soundloom.operators.cells`. Each query first searches its own
  cell. The lowest score in that top-k bounds the angle to any better item, and a second pass probes
  only the cells within that angle.

An approximate search always uses the index, and narrows the search angle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, coalesce, col, desc, expr, lit, when, xxhash64

from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import SCORE_STEP
from soundloom.limits import MAX_SEARCHED_DUPLICATES
from soundloom.operators.cells import (
    Cells,
    approximate_angle_fraction,
    should_build_index,
)
from soundloom.operators.joins import lookup
from soundloom.operators.ranking import running_totals, top_per_group
from soundloom.operators.shortlists import shortlists
from soundloom.operators.tiles import is_broadcastable, map_cross_join, map_tiles
from soundloom.workspace import materialize

# Controls the approximate search angle; see approximate_angle_fraction. Gives about 99% recall.
_APPROXIMATE_SIGMAS = 2.0


def most_similar(
    queries: DataFrame,
    items: DataFrame,
    limit: int | Column,
    *,
    query_id: str,
    item_id: str,
    vector: str = "vector",
    exclude: DataFrame | None = None,
    skip_self: bool = False,
    within: str | None = None,
    one_per: str | None = None,
    weight: str | None = None,
    exact: bool = True,
    index: Cells | None = None,
) -> DataFrame:
    """Rank items for each query by rounded cosine similarity, descending, and then by id.

    Returns ``query_id``, ``within`` if given, a 1-based ``rank``, ``item_id`` and ``score``. A zero
    vector scores 0 against every vector. Ids must be unique for each value of ``within``.

    Args:
        limit: The maximum results per query, as a number or an expression over ``queries``.
        exclude: Distinct ``(query_id, item_id)`` pairs to exclude from the results.
        skip_self: Exclude the item with the query's own id. Requires an integer ``limit``.
        within: A column of both inputs; a query only matches items with the same value.
        one_per: A column of ``items`` to deduplicate on, keeping the best item per non-null value.
        weight: A positive integer column of ``items``. Each query's results are truncated before
            their cumulative weight exceeds ``limit``, and the running sum is returned as ``total``.
            Weights may be any bigint, and ``limit`` up to 2^47.
        exact: If false, skip cells that are unlikely to contain a neighbour. Results still fill the
            limit and scores remain exact, but a few of the nearest items may be missed.
        index: The result of :func:`index_items` for these items, to avoid fitting a new index.
    """
    if skip_self + bool(one_per) + bool(weight) > 1:
        raise ValueError("Only one of skip_self, one_per and weight can be used")
    if index and (within or one_per or weight):
        raise ValueError(
            "A prepared index has no columns for within, one_per or weight"
        )
    queries = materialize(
        queries.withColumn(
            "_quota", lit(limit + 1 if skip_self else limit).cast("bigint")
        )
        .selectExpr(
            *_index_column_exprs(query_id, vector, within),
            "_quota AS quota",
            "-1D AS floor",
        )
        .where("quota > 0 AND pool IS NOT NULL")
    )
    items = _offers(items, item_id, vector, within, one_per, weight)
    if exclude is not None:
        exclude = exclude.select(
            col(quoted(query_id)).cast(queries.schema["id"].dataType).alias("id"),
            col(quoted(item_id)).cast(items.schema["id"].dataType).alias("linked"),
        ).dropna()

    candidates = _CandidateSearch(
        exclude, exact, bool(one_per), bool(within)
    ).candidates(queries, items, index)

    order_by = [desc("score"), "item"]
    if skip_self:
        candidates = candidates.where("query != item")
    if one_per:
        candidates = top_per_group(candidates, ["query", "pool", "family"], order_by, 1)
    if isinstance(limit, int) and not weight:
        ranked = top_per_group(candidates, ["query", "pool"], order_by, limit, "rank")
    else:
        totals = {"rank": lit(1), "total": col("weight").cast("decimal(28, 0)")}
        ranked = running_totals(
            materialize(candidates), ["query", "pool"], order_by, totals
        ).where("total <= quota")
    return ranked.selectExpr(
        f"query AS {quoted(query_id)}",
        *([f"pool AS {quoted(within)}"] if within else []),
        "int(rank) AS rank",
        f"item AS {quoted(item_id)}",
        "score",
        *(["bigint(total) AS total"] if weight else []),
    )


def index_items(items: DataFrame, item_id: str, vector: str = "vector") -> Cells:
    """Build an index for :func:`most_similar` that can be saved and reused across searches."""
    return Cells.fit(_offers(items, item_id, vector), items.count())


def _index_column_exprs(id_col: str, vector: str, within: str | None) -> list[str]:
    """Return the index column expressions. Each pool gets its own root cell, so searches never cross pools."""
    pool = quoted(within) if within else 0
    return [
        f"{quoted(id_col)} AS id",
        f"{quoted(vector)} AS vector",
        f"{pool} AS pool",
        f"{_root_cell_sql(pool)} AS cell",
    ]


def _root_cell_sql(pool: object) -> str:
    return f"xxhash64(string({pool}))"


def _offers(
    items: DataFrame,
    item_id: str,
    vector: str,
    within: str | None = None,
    one_per: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    dedup_key_sql = "string(NULL)"
    if one_per:
        dedup_key_sql = (
            f"coalesce(concat('=', {quoted(one_per)}), concat('#', {quoted(item_id)}))"
        )
    return items.selectExpr(
        *_index_column_exprs(item_id, vector, within),
        f"bigint({quoted(weight) if weight else 1}) AS weight",
        f"{dedup_key_sql} AS family",
    )


@dataclass(frozen=True)
class _CandidateSearch:
    """Generates candidates: a small superset of the final results."""

    excluded: DataFrame | None
    exact: bool
    has_families: bool
    has_pools: bool

    def candidates(
        self, queries: DataFrame, items: DataFrame, index: Cells | None
    ) -> DataFrame:
        n_queries = queries.count()
        columns = _result_columns(queries, items)
        if (
            self.exact
            and self.excluded is None
            and is_broadcastable(queries, n_queries)
        ):
            return map_cross_join(queries, n_queries, items, shortlists, columns)
        n_items = items.count()
        if self.exact and not should_build_index(items, n_queries, n_items):
            if self.has_pools:
                return map_tiles(
                    queries, items, shortlists, columns, self._links(items)
                )
            exclusions = (
                None
                if self.excluded is None
                else self.excluded.withColumn("cell", expr(_root_cell_sql(0)))
            )
            return map_tiles(
                queries, items, shortlists, columns, exclusions, (n_queries, n_items)
            )

        index = index or Cells.fit(items, n_items)
        assigned_queries = index.place(queries)
        max_duplicates = MAX_SEARCHED_DUPLICATES.of(items)
        duplicate_counts = index.items.groupBy(xxhash64("pool", "vector")).count()
        if duplicate_counts.where(col("count") > 2 * max_duplicates).isEmpty():
            return self._search_cells(index, assigned_queries, index.items)

        # Duplicate vectors cannot be split across cells, so every nearby query would have to score
        # them all. Ties are broken by lowest id, so most queries only need the first few.
        capped_items = materialize(self._first_copies(index.items, max_duplicates))
        candidates = self._search_cells(index, assigned_queries, capped_items)
        overflow_queries = materialize(
            self._may_outlast(assigned_queries, capped_items, max_duplicates)
        )
        if overflow_queries.isEmpty():
            return candidates
        remaining_items = materialize(
            index.items.join(capped_items, ["id", "pool"], "left_anti")
        )
        return candidates.union(
            self._search_cells(index, overflow_queries, remaining_items)
        )

    def _links(self, items: DataFrame) -> DataFrame | None:
        """Return the excluded pairs, each joined to its item's cell."""
        if self.excluded is None:
            return None
        return materialize(
            lookup(self.excluded, items.selectExpr("id AS linked", "cell"), "linked")
        )

    def _search_cells(
        self, index: Cells, queries: DataFrame, items: DataFrame
    ) -> DataFrame:
        columns = _result_columns(queries, items)
        exclusions = self._links(items)
        own_cell_candidates = materialize(
            map_tiles(queries, items, shortlists, columns, exclusions)
        )
        score_thresholds = (
            own_cell_candidates.where("fills_list")
            .groupBy(col("query").alias("id"), "pool")
            .agg(F.max("score").alias("floor"))
        )
        bounded_queries = (
            queries.drop("floor")
            .join(score_thresholds, ["id", "pool"], "left")
            .fillna(-1, "floor")
        )
        if self.exact:
            search_angle = expr(f"acos(greatest(floor - {SCORE_STEP}, -1))")
        else:
            # A query that has not reached its limit yet must probe every cell.
            fraction = when(
                col("floor") > -1, approximate_angle_fraction(_APPROXIMATE_SIGMAS)
            ).otherwise(1)
            search_angle = acos("floor") * fraction
        root_queries = bounded_queries.withColumnRenamed("cell", "home").withColumn(
            "cell", expr(_root_cell_sql("pool"))
        )
        probes = (
            index.probe(root_queries, search_angle).where("cell != home").drop("home")
        )
        return own_cell_candidates.union(
            map_tiles(probes, items, shortlists, columns, exclusions)
        )

    def _first_copies(self, items: DataFrame, max_duplicates: int) -> DataFrame:
        """Cap duplicates of a vector at ``max_duplicates`` families and ids per ``family``, lowest ids first."""
        group_cols = ["pool", "vector", "family"]
        capped_items = top_per_group(items, group_cols, ["id"], max_duplicates)
        if not self.has_families:
            return capped_items
        min_ids = capped_items.groupBy(*group_cols).agg(F.min("id").alias("head"))
        return capped_items.join(
            top_per_group(min_ids, group_cols[:2], ["head"], max_duplicates),
            group_cols,
            "left_semi",
        )

    def _may_outlast(
        self, queries: DataFrame, capped_items: DataFrame, max_duplicates: int
    ) -> DataFrame:
        """Return the queries that may need more than ``max_duplicates`` identical vectors to reach their limit."""
        min_weight = capped_items.agg(F.min("weight")).first()[0]
        n_available = lit(max_duplicates).cast("bigint")
        if self.excluded is not None:
            queries = queries.join(self.excluded.groupBy("id").count(), "id", "left")
            n_available -= coalesce("count", lit(0))
        return queries.where(col("quota") / min_weight > n_available).drop("count")


def _result_columns(queries: DataFrame, items: DataFrame) -> dict[str, str]:
    query_types = dict(queries.dtypes)
    item_types = dict(items.dtypes)
    return {
        "query": query_types["id"],
        "pool": query_types["pool"],
        "quota": "bigint",
        "item": item_types["id"],
        "weight": "bigint",
        "family": "string",
        "score": "double",
        "fills_list": "boolean",
    }
