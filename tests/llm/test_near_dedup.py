import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from soundloom.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from soundloom.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpora import (
    documents,
    folded_words,
    sort_rows,
    edge_case_rows,
    prose,
    collect_result_rows,
    windows,
)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", f"new{seed}"])
    return " ".join(words)


def brute_force_clusters(rows):
    bags = [
        Counter(windows(words, min(5, len(words) or 1)))
        for words in (folded_words(row[1]) for row in rows)
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
        )
        is_similar = overlap and 5 * overlap >= 4 * (
            bags[a].total() + bags[b].total() - overlap
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            for i in (merged := clusters[a] | clusters[b]):
                clusters[i] = merged
    cluster_ids = (
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    )
    return sort_rows(
        (row[0], cluster_id, len(members))
        for row, cluster_id, members in zip(rows, cluster_ids, clusters)
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [1]),
        ([5], [7]),
        ([1000, 1], [600, 3]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([3, 0], [0, 3]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right):
    elements = (
        np.random.default_rng(0)
        .integers(2**63, size=(300, len(left)), dtype=np.uint64)
        .repeat(2, axis=0)
    )
    weights = np.tile([left, right], (300, 1))
    bags = Bags(
        np.append(0, (weights > 0).sum(axis=1).cumsum()),
        elements[weights > 0],
        weights[weights > 0],
    )
    signatures = compute_signatures(bags, 128)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.3)


def test_signatures_are_independent_of_batching():
    texts = [b"one", b"a b c " * 500, prose(1, 3000).encode(), b""]
    unbatched = [
        compute_signatures(build_shingle_bags([text], 5), 128)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(texts, 5), 128), unbatched
    )


def test_clusters_match_brute_force_with_large_tiled_buckets(spark):
    base_text = prose("base", 120)
    passage = prose("passage", 80)
    chain_words = prose("chain", 400).split()
    texts = [apply_random_edits(base_text, i, 1 + i % 4) for i in range(150)]
    texts += [f"{passage} {prose(i, 4 + i % 40)}" for i in range(120)]
    texts += [" ".join(chain_words[i : i + 104]) for i in range(0, 200, 10)]
    texts += ["a b c d e " * n for n in (10, 12, 30)] + [
        "Two words",
        "two, WORDS!",
        "two",
    ]
    texts += [
        prose("edge", 44),
        prose("edge", 54),
        prose("under", 44),
        prose("under", 55),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = near_duplicate_classes(
        documents(spark, rows, "class_id"), tile_shingles=4096
    ).collect()
    assert sort_rows(row[:3] for row in actual) == brute_force_clusters(rows)
    assert all(row.is_first == (row.doc_id == row.class_id) for row in actual)


def test_keeps_exactly_one_row_per_cluster(spark):
    base_text = prose("base", 200)
    other_text = prose("other", 200)
    rows = [(i, base_text) for i in range(5, 300)] + [
        (3, apply_random_edits(base_text, 1, 1)),
        (None, base_text),
        (1, other_text),
        (1, other_text),
    ]
    docs_df = documents(spark, rows, "is_first")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_result_rows(deduped_df, "doc_id", "text") == [
        (1, other_text),
        (3, apply_random_edits(base_text, 1, 1)),
    ]
