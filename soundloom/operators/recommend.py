"""Content-based recommendation from seed items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull

from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import as_vector, vector_mean, vector_size
from soundloom.operators.cells import Cells
from soundloom.operators.joins import lookup
from soundloom.operators.neighbours import most_similar
from soundloom.operators.prepare import project
from soundloom.workspace import materialize


def mean_vectors(
    df: DataFrame,
    group_cols: Sequence[str],
    col: str = "vector",
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean vector and row count (``n_rows``) of each group."""
    size = vector_size(df, col)
    return df.groupBy(*map(quoted, group_cols)).agg(
        as_vector(vector_mean(col, size, weight), col, size), count("*").alias("n_rows")
    )


def get_list_items(
    entries: DataFrame, items: DataFrame, list_col: str, id_col: str
) -> DataFrame:
    """Deduplicate list entries and join them to ``items``, dropping null ids and unknown items."""
    pairs = project(entries, [list_col, id_col]).distinct()
    return materialize(lookup(pairs.where(isnotnull(quoted(list_col))), items, id_col))


def similar_items(
    items: DataFrame,
    seeds: DataFrame | None,
    id_col: str,
    col: str = "vector",
    k: int = 10,
    cluster_col: str | None = None,
    exact: bool = True,
    index: Cells | None = None,
) -> DataFrame:
    """Return each seed's ``k`` nearest neighbours as ``(seed_id, rank, <id_col>, score)``.

    ``seeds`` holds item ids in ``id_col``; duplicates and unknown ids are ignored. If it is None,
    every item is a seed. A seed never matches itself. ``cluster_col`` restricts matches to the seed's
    cluster and is included in the output. For ``exact`` and ``index``, see ``most_similar``.
    """
    queries = items
    if seeds is not None:
        queries = lookup(
            items, project(seeds, [id_col]).distinct(), id_col, "left_semi"
        )
    return most_similar(
        queries.withColumnRenamed(id_col, "seed_id"),
        items,
        k,
        query_id="seed_id",
        item_id=id_col,
        vector=col,
        skip_self=True,
        within=cluster_col,
        exact=exact,
        index=index,
    )


def build_playlists(
    items: DataFrame,
    seeds: DataFrame,
    id_col: str,
    col: str = "vector",
    length: int = 20,
    list_col: str = "playlist_id",
    exact: bool = True,
) -> DataFrame:
    """Recommend the items closest to each seed list's mean vector, excluding its own seeds.

    Returns ``(<list_col>, position, <id_col>, score)``. A list with no known seeds produces no rows.
    """
    seed_items = get_list_items(seeds, project(items, [id_col, col]), list_col, id_col)
    return most_similar(
        mean_vectors(seed_items, [list_col], col),
        items,
        length,
        query_id=list_col,
        item_id=id_col,
        vector=col,
        exclude=seed_items,
        exact=exact,
    ).withColumnRenamed("rank", "position")
