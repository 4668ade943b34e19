from collections import Counter

from pyspark.sql.functions import expr

from soundloom.llm import substring_dedup
from soundloom.llm.substring_dedup import remove_repeated_passages, find_repeated_paths
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    collect_result_rows,
    verbatim_words,
    windows,
)


def brute_force_substring_dedup(rows, window_size):
    counts = Counter(
        window
        for _, text in rows
        for window in windows(verbatim_words(text), window_size)
    )
    for doc_id, text in rows:
        words = verbatim_words(text)
        removed_indices = {
            i + j
            for i, window in enumerate(windows(words, window_size))
            if counts[window] > 1
            for j in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, rows, window_size):
    result_df = remove_repeated_passages(
        documents(spark, rows, "n_words", "REMOVED_SPANS"), window_size
    )
    actual = collect_result_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*row[:3], verbatim_words(row[3])) for row in actual) == sort_rows(
        brute_force_substring_dedup(rows, window_size)
    )


def test_shared_passages_periodic_text_and_edge_cases_match_brute_force(spark):
    passage = prose("passage", 90).split()
    spans = [(0, 90), (0, 90), (10, 45), (20, 54), (50, 90)]
    texts = [
        f"{prose(i, i * 7)}\n{'  '.join(passage[a:b])}\t{prose(-i, 30)}"
        for i, (a, b) in enumerate(spans)
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        "a b c " * 30,
        f"{prose('own', 40)} and {prose('own', 40)}",
    ]
    texts += [
        prose("case", 50),
        prose("case", 50).upper(),
        prose("short", 34),
        prose("short", 34),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 35)


def test_handles_node_hash_collisions_in_highly_branched_graph(spark, monkeypatch):
    original_visits = substring_dedup._visits

    def visits_with_collisions(window, batch):
        columns = original_visits(window, batch)
        return {**columns, "node": columns["node"] % 4096}

    monkeypatch.setattr(substring_dedup, "_visits", visits_with_collisions)
    assert_matches_brute_force(
        spark, [(i, prose(i, i, vocabulary=4)) for i in range(60)], 6
    )


def test_shared_path_splits_where_texts_diverge(spark):
    texts = ["x a b c d e f g h y", "z a b c d e f g h", "a b c d e q"]
    df = spark.createDataFrame(list(zip("012", texts)), "key string, text string")
    paths_df = find_repeated_paths(df.selectExpr("binary(key)", "binary(text)"), 3)
    occurrences_df = paths_df.groupBy("path").agg(
        expr("sort_array(collect_list(concat_ws(':', string(key), start, stop)))")
    )
    assert sorted(row[1] for row in occurrences_df.collect()) == [
        ["0:1:6", "1:1:6", "2:0:5"],
        ["0:4:9", "1:4:9"],
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 35)
