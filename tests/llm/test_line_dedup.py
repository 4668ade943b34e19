import random
import re
from os.path import commonprefix

from soundloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from soundloom.llm.suffix_array import (
    compute_final_ranks,
    prefix_ranks,
    previous_factors,
)
from soundloom.workspace import store
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    collect_result_rows,
)


def brute_force_line_dedup(rows, min_lines, min_chars):
    seen_suffixes, results = [], {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines, removed_indices = row[1].split("\n") if row[1] else [], set()
        for i in range(len(lines)):
            longest_match = max(
                (commonprefix([lines[i:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            has_word = re.search(r"[^\W_]", "".join(longest_match))
            if (
                has_word
                and len(longest_match) >= min_lines
                and sum(len(line.strip()) for line in longest_match) >= min_chars
            ):
                removed_indices.update(range(i, i + len(longest_match)))
            seen_suffixes.append(lines[i:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[row] = row[0], len(lines), len(removed_indices), deduped_text
    return sort_rows(results[row] for row in rows)


def test_suffix_array_and_previous_factors_across_many_blocks(spark):
    rng, suffixes = random.Random(1), {}
    for start in range(0, 600, 10):
        symbols = rng.choices([3, 11, 40], [5, 2, 1], k=rng.randint(1, 8))
        suffixes |= {start + i: symbols[i:] for i in range(len(symbols))}
    first_symbols = sorted(suffix[0] for suffix in suffixes.values())
    rows = [
        (pos, first_symbols.index(suffix[0]), pos // 10 * 10, pos + len(suffix))
        for pos, suffix in suffixes.items()
    ]
    df = spark.createDataFrame(
        rows, "pos bigint, symbol bigint, start bigint, stop bigint"
    ).coalesce(2)

    levels = prefix_ranks(df, store, band=7)
    sorted_suffixes = sorted(suffixes.values())
    expected_ranks = {
        pos: sorted_suffixes.index(suffix) for pos, suffix in suffixes.items()
    }
    assert sorted(compute_final_ranks(levels).select("pos", "rank").collect()) == list(
        expected_ranks.items()
    )

    expected_lengths = {
        pos: max(
            (len(commonprefix([suffix, suffixes[p]])) for p in suffixes if p < pos),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    assert sorted(previous_factors(levels, store, block=7).collect()) == [
        item for item in expected_lengths.items() if item[1]
    ]


def test_keeps_first_occurrence_and_respects_min_chars(spark):
    banner = prose("banner", 12)
    short_lines = [prose(i, 3) for i in range(5)]
    texts = [
        [banner, "}", *short_lines],
        ["new", banner, "other", "}"],
        [*short_lines[1:], "}", "", banner, ""],
        [short_lines[0], "between", short_lines[1], banner + "\r"],
        [banner, "}", *short_lines],
        ["the same twenty-odd characters"] * 4,
    ]
    rows = [
        *reversed(list(enumerate(map("\n".join, texts)))),
        *edge_case_rows(),
        (None, banner),
    ]
    docs_df = documents(spark, rows, "n_lines", "removed_spans")
    for min_chars, result_df in [
        (0, remove_repeated_lines(docs_df)),
        (50, remove_repeated_lines(docs_df, min_chars=50)),
    ]:
        actual = collect_result_rows(
            result_df, "doc_id", "n_lines", "n_removed", "text"
        )
        assert actual == brute_force_line_dedup(rows, 1, min_chars)
        assert {
            (0, 7, 0, "\n".join(texts[0])),
            (1, 4, 1, "new\nother\n}"),
            (4, 7, 7, ""),
        } <= set(actual)


def test_removes_short_boilerplate_and_keeps_lines_without_words(spark):
    # The ad text is synthetic test data.
    rows = [
        (i, f"a{i}\nBuy now!\nb{i}\n広告\nc{i}\n\nd{i}\n{'-' * 60}\ne{i}")
        for i in range(3)
    ]
    deduped_rows = [(i, f"a{i}\nb{i}\nc{i}\n\nd{i}\n{'-' * 60}\ne{i}") for i in (1, 2)]
    result_df = drop_repeated_lines(documents(spark, [*rows, (3, "Buy now!")]))
    assert collect_result_rows(result_df, "doc_id", "text") == [rows[0], *deduped_rows]


def test_drop_repeated_lines_preserves_columns_and_handles_long_documents(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    docs_df = documents(
        spark,
        [(1, long_text), (2, long_text), (3, None), (4, "line 5\nend\nline 8\nline 9")],
        "n_lines",
    )
    result_df = drop_repeated_lines(docs_df, min_lines=2, min_chars=0)
    assert result_df.columns == docs_df.columns
    assert collect_result_rows(result_df, "doc_id", "text", "n_lines") == [
        (1, long_text, "n_lines"),
        (3, "", "n_lines"),
        (4, "line 5\nend", "n_lines"),
    ]
