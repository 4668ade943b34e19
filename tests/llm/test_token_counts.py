import numpy as np
import pytest

from soundloom.llm.prefix_sums import exclusive_scan
from soundloom.llm.token_counts import document_lengths, list_token_files, token_totals
from tests.llm.corpora import sort_rows

SEPARATOR_TOKEN_ID = 0x0101


@pytest.mark.parametrize(("dtype", "block_bytes"), [("<u2", 14), (">u4", 2**20)])
def test_document_lengths_round_trip_through_token_files(
    spark, tmp_path, dtype, block_bytes
):
    lengths_by_file = {
        "a b%.bin": [6, 0, 0, 5, 200, 7, 6, 1],
        "open.bin": [3, 40],
        "open_only.bin": [14],
        "empty.bin": [],
    }
    expected = []
    for name, sizes in lengths_by_file.items():
        # The separator's byte pattern appears across the boundary between adjacent filler tokens.
        tokens = [
            token
            for size in sizes
            for token in [*([0x0100, 0x0001] * size)[:size], SEPARATOR_TOKEN_ID]
        ]
        is_unterminated = name.startswith("open")
        (tmp_path / name).write_bytes(
            np.array(tokens[: len(tokens) - is_unterminated], dtype).tobytes()
            + b"\1" * is_unterminated
        )
        for i, size in enumerate(sizes):
            expected.append(
                (
                    name,
                    i,
                    sum(sizes[:i]) + i,
                    size,
                    not (is_unterminated and i == len(sizes) - 1),
                )
            )

    files_df = list_token_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df)
        .union(spark.sql("VALUES (NULL, 8L), ('nowhere', NULL)"))
        .selectExpr("*", "0 AS block")
    )
    lengths_df = document_lengths(files_df, SEPARATOR_TOKEN_ID, dtype, block_bytes)
    actual_df = lengths_df.selectExpr(
        "url_decode(substring_index(path, '/', -1))", *lengths_df.columns[1:]
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert sorted(row[1:] for row in token_totals(lengths_df).collect()) == [
        (1, 14, 14),
        (2, 43, 40),
        (8, 225, 200),
    ]


def test_handles_empty_file_list(spark):
    assert (
        document_lengths(
            spark.createDataFrame([], "path string, length bigint"), 0
        ).collect()
        == []
    )


def test_exclusive_scan_accumulates_across_bands(spark):
    rows = [(group, pos, pos * 7 % 11) for group in "ab" for pos in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "g string, at int, v int").coalesce(2)
    actual = exclusive_scan(
        df, ["g"], "at", band=8, total=("sum", "v"), top=("max", "v")
    ).collect()
    prefixes = [
        [v for g, pos, v in rows if g == row[0] and pos < row[1]] for row in rows
    ]
    assert sorted(actual) == [
        (*row, sum(prefix) if prefix else None, max(prefix, default=None))
        for row, prefix in zip(rows, prefixes)
    ]
