"""Top-k neighbours of each item by basket co-occurrence.

Counting co-occurrences takes a self-join that is quadratic in basket size. Two optimizations skip
most pairs in the largest baskets while keeping the result exact:

* Only pairs that share at least two baskets matter, so a pair can be skipped in the basket that is
  the largest for both items. Another basket generates the pair, and the skipped one is added to
  its count.
* Each item carries a list of its oversized baskets (``giants``), and intersecting two lists gives
  their contribution to the count. Items with the same list and basket count tie as neighbours, so
  only the lowest ids among them are candidates in oversized baskets.

The remaining pairs are generated in blocks of bounded size and pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import SCORE_DECIMALS
from soundloom.limits import TILE_ROWS
from soundloom.operators.joins import skew_join, lookup
from soundloom.operators.prepare import project
from soundloom.operators.ranking import top_per_group
from soundloom.workspace import materialize


def frequent_neighbours(
    entries: DataFrame, basket_col: str, item_col: str, k: int
) -> DataFrame:
    """Return ``(<item_col>, rank, neighbour_id, n_shared, score)`` from distinct basket entries.

    Neighbours share at least two baskets. ``score`` is ``n_shared`` divided by the geometric mean of
    the two items' basket counts, rounded. Each item keeps its top ``k``, with ties broken by lowest id.
    """
    entries = project(entries, {basket_col: "basket", item_col: "item"})
    basket_sizes = materialize(
        entries.groupBy("basket").agg(count("*").alias("length"))
    )
    is_oversized = f"length > {TILE_ROWS.of(entries)}"
    entries = lookup(entries, basket_sizes, "basket")
    item_stats = materialize(
        entries.groupBy("item")
        .agg(
            count("*").alias("degree"),
            expr(
                f"sort_array(collect_list(if({is_oversized}, basket, NULL))) AS giants"
            ),
            expr("max(struct(length, basket)).basket AS longest"),
        )
        .where("degree >= 2")
    )
    entries = materialize(lookup(entries, item_stats, "item"))

    regular_entries = entries.where(f"NOT {is_oversized}")
    basket_pairs = _join_basket_pairs(
        regular_entries.where("basket != longest"), regular_entries
    ).where("a.item < b.item OR basket = b.longest")
    cooccurrences = _expand_cooccurrences(basket_pairs, counts=1)
    if basket_sizes.where(is_oversized).count() > 1:
        in_multiple_oversized = "size(giants) >= 2"
        candidate_items = top_per_group(
            item_stats.where(in_multiple_oversized),
            ["giants", "degree"],
            ["item"],
            k + 1,
        )
        oversized_entries = entries.where(f"{is_oversized} AND {in_multiple_oversized}")
        candidate_entries = materialize(
            oversized_entries.join(candidate_items, "item", "left_semi")
        )
        basket_pairs = _join_basket_pairs(oversized_entries, candidate_entries).where(
            "a.item != b.item"
        )
        cooccurrences = cooccurrences.union(
            _expand_cooccurrences(basket_pairs, counts=0)
        )

    scored_pairs = (
        cooccurrences.groupBy("low", "high", "degrees", "unpaired")
        .agg((F.sum("counts") + col("unpaired")).alias("n_shared"))
        .where("n_shared >= 2")
        .selectExpr(
            f"stack(2, low, high, high, low) AS ({quoted(item_col)}, neighbour_id)",
            "n_shared",
            f"round(n_shared / sqrt(degrees), {SCORE_DECIMALS}) AS score",
        )
    )
    top_neighbours = top_per_group(
        scored_pairs, [item_col], [desc("score"), "neighbour_id"], k, "rank"
    )
    return project(
        top_neighbours, [item_col, "rank", "neighbour_id", "n_shared", "score"]
    )


def _join_basket_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    sides = (
        df.selectExpr("basket", f"struct(item, degree, giants, longest) AS {alias}")
        for df, alias in ((left, "a"), (right, "b"))
    )
    return skew_join(*sides, ["basket"])


def _expand_cooccurrences(pairs: DataFrame, counts: int) -> DataFrame:
    """Return one row per co-occurrence. ``unpaired`` is the number of shared baskets not counted by the join."""
    return pairs.selectExpr(
        "least(a.item, b.item) AS low",
        "greatest(a.item, b.item) AS high",
        "double(a.degree) * b.degree AS degrees",
        "if(size(a.giants) = 0, int(a.longest = b.longest), size(array_intersect(a.giants, b.giants))) AS unpaired",
        f"{counts} AS counts",
    )
