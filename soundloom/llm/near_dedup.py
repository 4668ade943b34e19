"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

Exact duplicates are first collapsed into one *node*. Nodes whose BagMinHash signatures match in a
band share an LSH *bucket*. Links within a bucket are found without materializing all of its pairs:

1. Each node is verified against a leader, the best-connected node in one of its buckets. This alone
   links most of a near-duplicate group, with one comparison per member.
2. In large buckets, members with too many unique shingles to reach the threshold are pruned. This
   eliminates buckets whose members share only boilerplate.
3. Buckets that still span multiple clusters are compared in bounded-size tiles. Members of the
   bucket's largest cluster are not compared with each other, and a tile emits only a spanning forest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from soundloom.functions.matrices import row_chunks
from soundloom.functions.sql_text import quoted
from soundloom.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, find_run_starts
from soundloom.llm.bag_minhash import (
    Bags,
    compute_band_hashes,
    build_shingle_bags,
    compute_signatures,
)
from soundloom.llm.batches import (
    Columns,
    group_into_lists,
    per_text,
    flat_map_texts,
    text_bytes,
)
from soundloom.llm.documents import (
    digest,
    document_key,
    hint_hash_join,
    unique_column_name,
)
from soundloom.operators.components import connected_components, merge_labels
from soundloom.workspace import Materializer, scratch, store

# Shingles per tile side. Each text counts as at least 1/2048 of this, which bounds the overlap matrix.
TILE_SHINGLES = 2**19

# Buckets with more members than this are worth pruning before the tiled comparison.
_LARGE_BUCKET_SIZE = 32


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``class_id``, ``class_size`` and ``is_first``.

    Two texts are linked if they are identical, or if the weighted Jaccard similarity of their shingle
    multisets meets the threshold; see ``cluster_documents`` for the options. Each cluster is a
    connected component. Its first document has the lowest id, which becomes the ``class_id``. Null
    ids sort last, and ties on id are broken by text digest.

    Word comparison ignores ASCII case and punctuation. A text shorter than the shingle size forms a
    single shingle. Texts without words are linked only if identical, with null treated as empty.
    Duplicate rows are all returned and counted, and have the same ``is_first`` value.
    """
    return cluster_documents(docs, id_col, text_col, **options).select(
        col("id").alias(id_col), "class_id", "class_size", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster: the first, with all its columns."""
    key = document_key(id_col, text_col)
    key_col = unique_column_name("_kept", docs)
    first_keys = (
        cluster_documents(docs, id_col, text_col, **options)
        .where("is_first")
        .select(col("key").alias(key_col))
    )
    unique_docs = docs.withColumn(key_col, key).dropDuplicates([key_col])
    return unique_docs.join(
        hint_hash_join(first_keys.distinct()), key_col, "left_semi"
    ).drop(key_col)


def cluster_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    shingle: int = 5,
    bands: int = 32,
    band_size: int = 4,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster the documents and return ``(key, id, class_id, class_size, is_first)`` for each row.

    Every link is verified against the actual shingles. A pair with similarity ``s`` shares no bucket
    with probability ``(1 - s**band_size)**bands``: by default 5 in 10^8 at the threshold, and less
    than 1 in 10^14 at 0.9. A lower threshold needs more or smaller bands.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    key = document_key(id_col, text_col)
    text = text_bytes(text_col)
    sketch = per_text(
        partial(_compute_lsh_buckets, shingle, bands, band_size),
        {"size": "bigint", "buckets": "array<bigint>"},
        text,
    )
    sort_key = struct(isnull("id").alias("unnamed"), "id", "key")
    with scratch(docs.sparkSession) as materialize:
        sketches = materialize(
            docs.select(
                key,
                col(quoted(id_col)).alias("id"),
                digest(text).alias("content"),
                sketch.alias("sketch"),
            )
        )
        nodes = materialize(
            sketches.groupBy("content")
            .agg(
                F.min(sort_key).alias("first"),
                count("*").alias("copies"),
                first("sketch").alias("sketch"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = _get_bucket_members(nodes, materialize)
        candidate_keys = nodes.join(
            hint_hash_join(members.select("node").distinct()), "node"
        ).select("first.key", "node")
        texts = materialize(
            docs.select(key, text.alias("text"))
            .join(hint_hash_join(candidate_keys), "key")
            .drop("key")
            .dropDuplicates(["node"])
        )
        labels = _link_to_leaders(members, texts, threshold, shingle, materialize)
        matchable_members = _prune_unmatchable_members(
            members, texts, threshold, shingle
        )
        tiles = _build_tiles(
            materialize(_join_labels(matchable_members, labels)),
            texts,
            tile_shingles,
            materialize,
        )
        links = tiles.groupBy("bucket", "row", "column").applyInArrow(
            lambda tile: _find_tile_links(tile, threshold, shingle),
            "left bigint, right bigint",
        )
        components = connected_components(links).toDF("label", "root")
        assignments = materialize(
            _join_labels(nodes, labels)
            .join(hint_hash_join(components), "label", "left")
            .selectExpr("content", "first", "copies", "nvl(root, label) AS root")
        )
        clusters = materialize(
            assignments.groupBy("root").agg(
                F.min("first").alias("head"), F.sum("copies").alias("size")
            )
        )
        return store(
            sketches.join(
                hint_hash_join(assignments.join(hint_hash_join(clusters), "root")),
                "content",
            ).selectExpr(
                "key",
                "id",
                "head.id AS class_id",
                "size AS class_size",
                "key = head.key AS is_first",
            )
        )


def _get_bucket_members(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(bucket, node, size, crowd, least_size)`` for buckets with more than one member."""
    members = nodes.selectExpr(
        "node", "sketch.size", "explode(sketch.buckets) AS bucket"
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("size").alias("least_size")
    )
    return materialize(
        members.join(
            hint_hash_join(materialize(bucket_stats.where("crowd > 1"))), "bucket"
        )
    )


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(hint_hash_join(labels), "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _link_to_leaders(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``(node, label)`` for nodes that reach a better-connected node through verified links.

    A bucket's leader is the member with the largest total bucket size, which in a group of edited
    copies is the original. Each node is verified against its most frequent leader.
    """
    leader_scores = members.groupBy("node").agg(
        struct(F.sum("crowd"), "node").alias("leader")
    )
    leaders = materialize(
        members.join(hint_hash_join(leader_scores), "node")
        .groupBy("bucket")
        .agg(F.max("leader").alias("leader"))
    )
    candidate_links = (
        members.join(hint_hash_join(leaders), "bucket")
        .where("leader.node != node")
        .groupBy("node")
        .agg(mode("leader", deterministic=True)["node"].alias("label"))
    )
    pairs = (
        candidate_links.join(texts.hint("merge"), "node")
        .join(texts.selectExpr("node AS label", "text AS other").hint("merge"), "label")
        .selectExpr(
            "node", "label", "concat(text, other) AS text", "length(text) AS cut"
        )
    )
    verify_batch = partial(_verify_pairs, threshold, shingle)
    return _compress_paths(
        materialize(
            flat_map_texts(pairs, verify_batch, {"node": "bigint", "label": "bigint"})
        ),
        materialize,
    )


def _compress_paths(forest: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve each node's ``label`` to its root by pointer jumping, tripling the stride per iteration."""
    while True:
        parents = hint_hash_join(forest.selectExpr("node AS label", "label AS above"))
        for _ in range(2):
            forest = forest.join(parents, "label", "left").selectExpr(
                "node", "nvl(above, label) AS label", "isnotnull(above) AS moved"
            )
        forest = materialize(forest)
        if forest.where("moved").isEmpty():
            return forest.drop("moved")


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, threshold: float, shingle: int
) -> DataFrame:
    """Drop members of large buckets that provably cannot match any other member of the bucket.

    A link between sizes ``a`` and ``b`` needs an overlap of at least ``t * max(a, b)`` and
    ``t * (a + b) / (1 + t)``. Shingles found in no other large-bucket node cannot contribute to it.
    """
    large_bucket_nodes = (
        members.where(f"crowd > {_LARGE_BUCKET_SIZE}").select("node").distinct()
    )
    fields = {"shingle": "bigint", "node": "bigint", "weight": "bigint"}
    unique_shingle_weights = (
        flat_map_texts(
            texts.join(hint_hash_join(large_bucket_nodes), "node"),
            partial(_explode_shingles, shingle),
            fields,
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        .where("holders = 1")
        .groupBy("node")
        .agg(F.sum("weight").alias("private"))
    )
    size = col("size")
    min_overlap = threshold * greatest(
        size, (size + col("least_size")) / (1 + threshold)
    )
    is_unmatchable = (col("crowd") > _LARGE_BUCKET_SIZE) & (
        size - col("private") < min_overlap - 1e-6
    )
    matchable = members.join(
        hint_hash_join(unique_shingle_weights), "node", "left"
    ).where(~is_unmatchable.eqNullSafe(True))
    return matchable.select("bucket", "node", "size")


def _build_tiles(
    members: DataFrame, texts: DataFrame, tile_shingles: int, materialize: Materializer
) -> DataFrame:
    """Distribute the texts of each bucket with multiple labels over a grid of comparison tiles.

    Every member is hashed to one grid column. Members outside the label with the largest total
    weight are also hashed to one grid row. Buckets with identical members are deduplicated.
    """
    total_weight = F.sum(greatest("size", lit(tile_shingles // 2048)))
    grids = materialize(
        members.groupBy("bucket", "label")
        .agg(total_weight.alias("mass"), bit_xor(xxhash64("node")).alias("roster"))
        .groupBy("bucket")
        .agg(
            max_by("label", struct("mass", "label")).alias("heaviest"),
            ceil((F.sum("mass") - F.max("mass")) / tile_shingles).alias("rows"),
            ceil(F.sum("mass") / tile_shingles).alias("columns"),
            bit_xor("roster").alias("roster"),
        )
        .where("rows > 0")
        .groupBy("heaviest", "rows", "columns", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    cells_sql = """array_union(
        transform(sequence(0, rows - 1), r -> struct(r AS row, own_column AS column)),
        if(own_row IS NULL, array(), transform(sequence(0, columns - 1), c -> struct(own_row AS row, c AS column)))
    )"""
    return (
        members.join(hint_hash_join(grids), "bucket")
        .selectExpr(
            "*",
            "if(label = heaviest, NULL, pmod(xxhash64(node), rows)) AS own_row",
            "pmod(xxhash64(node), columns) AS own_column",
        )
        .join(texts.hint("merge"), "node")
        .selectExpr(
            "bucket", "label", "text", "own_row", "own_column", f"inline({cells_sql})"
        )
        .selectExpr(
            "bucket",
            "row",
            "column",
            "label",
            "text",
            "row <=> own_row AS in_row",
            "column = own_column AS in_column",
        )
    )


def _compute_lsh_buckets(
    shingle: int, bands: int, band_size: int, batch: pa.RecordBatch
) -> Columns:
    bags = build_shingle_bags(batch["text"].to_pylist(), shingle)
    non_empty = np.flatnonzero(bags.sizes)
    buckets = compute_band_hashes(
        compute_signatures(bags, bands * band_size)[non_empty], bands
    )
    return {
        "size": bags.sizes,
        "buckets": group_into_lists(
            non_empty.repeat(bands), len(batch), buckets.ravel()
        ),
    }


def _explode_shingles(shingle: int, batch: pa.RecordBatch) -> Columns:
    bags = build_shingle_bags(batch["text"].to_pylist(), shingle)
    return {
        "shingle": bags.elements.view(np.int64),
        "node": batch["node"].take(bags.rows),
        "weight": bags.weights,
    }


def _bags_to_sets(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Return bag indices and elements, numbering repeats so that set overlap equals multiset overlap."""
    occurrence_idx = concat_ranges(np.zeros_like(bags.weights), bags.weights).astype(
        np.uint64
    )
    return (
        bags.rows.repeat(bags.weights),
        bags.elements.repeat(bags.weights) + occurrence_idx * GOLDEN_RATIO_64,
    )


def _verify_pairs(threshold: float, shingle: int, batch: pa.RecordBatch) -> Columns:
    """Keep pairs that meet the similarity threshold. Each row holds two texts concatenated at ``cut``."""
    pairs = zip(batch["text"].to_pylist(), batch["cut"].to_pylist())
    bags = build_shingle_bags(
        [part for text, offset in pairs for part in (text[:offset], text[offset:])],
        shingle,
    )
    pair_sizes = bags.sizes.reshape(-1, 2).sum(axis=1)
    pair_elements = map(
        np.sort, np.split(_bags_to_sets(bags)[1], np.cumsum(pair_sizes)[:-1])
    )
    overlaps = np.array(
        [np.count_nonzero(elements[1:] == elements[:-1]) for elements in pair_elements]
    )
    matches = batch.filter(overlaps / (pair_sizes - overlaps) >= threshold)
    return {"node": matches["node"], "label": matches["label"]}


def _find_tile_links(tile: pa.Table, threshold: float, shingle: int) -> pa.Table:
    """Compare a tile's row texts with its column texts and return a spanning forest of matching labels."""
    bags = build_shingle_bags(tile["text"].to_pylist(), shingle)
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_row", "in_column")
    )
    overlaps = _compute_overlaps(bags, rows, columns)
    sizes = bags.sizes
    labels, label_idx = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = initial_roots = np.arange(len(labels))
    for chunk in row_chunks(len(rows), len(columns)):
        unions = sizes[rows[chunk], None] + sizes[columns] - overlaps[chunk]
        left, right = np.nonzero(overlaps[chunk] / unions >= threshold)
        roots = merge_labels(
            roots, label_idx[rows[chunk][left]], label_idx[columns[right]]
        )
    return pa.table(
        {
            "left": labels[roots != initial_roots],
            "right": labels[roots[roots != initial_roots]],
        }
    )


def _compute_overlaps(bags: Bags, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute the exact overlap of each bag in ``rows`` with every other bag in ``columns``.

    Elements that occur in the same bags are collapsed into one weighted column of the incidence
    matrix, so near-duplicates need only about one column per edit.
    """
    bag_ids, elements = _bags_to_sets(bags)
    order = np.argsort(elements)
    bag_ids, starts = bag_ids[order], find_run_starts(elements[order])
    counts = np.diff(starts, append=len(bag_ids))
    membership_hashes = np.add.reduceat(
        mix64(bag_ids.astype(np.uint64) + GOLDEN_RATIO_64), starts
    )
    shared = np.flatnonzero(counts > 1)
    _, first_idx, weights = np.unique(
        membership_hashes[shared], return_index=True, return_counts=True
    )
    starts, counts = starts[shared[first_idx]], counts[shared[first_idx]]

    overlaps = np.zeros((len(rows), len(columns)))
    for block in (slice(i, i + 512) for i in range(0, len(starts), 512)):
        sizes = counts[block]
        incidence = np.zeros((len(bags.bounds) - 1, len(sizes)))
        incidence[
            bag_ids[concat_ranges(starts[block], sizes)],
            np.arange(len(sizes)).repeat(sizes),
        ] = 1
        overlaps += (incidence[rows] * weights[block]) @ incidence[columns].T
    return overlaps
