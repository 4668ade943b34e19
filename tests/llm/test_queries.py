"""End-to-end tests for the LLM queries and the corpus pipeline."""

import html
import os
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from soundloom.llm import queries, queries_sql
from soundloom.llm.__main__ import main
from soundloom.workspace import store
from tests.llm.corpora import documents, edge_case_rows, prose, collect_result_rows
from tests.llm.test_packing import encode_with_eos
from tests.support import assert_same_rows, run_duckdb_query, run_concurrently

REFERENCE_SQL = {
    "license_report": queries_sql.LICENSE_NAME_PLACES,
    "repeated_passages": queries_sql.REPEATED_PASSAGES,
    "benchmark_overlap": queries_sql.BENCHMARK_OVERLAP,
    "nearest_embeddings": queries_sql.NEAREST_EMBEDDINGS,
}

# Synthetic corpus with a made-up insult and a test case for each pipeline stage.
BANNER = prose("banner", 15)
ESSAY = prose("essay", 300)
QUESTION = prose("question", 20)
TOXIC_DOCS = [(i, f"{prose(i, 30)} snarfle") for i in range(100, 120)]
PLANTED_DOCS = [
    (1, f"{BANNER}\n{ESSAY}"),
    (2, f"{BANNER}\n{ESSAY}"),
    (3, f"{ESSAY} with a new ending"),
    (4, f"{prose(4, 50)} {QUESTION}"),
    (5, f"{prose(5, 50)}\n{BANNER}"),
]
CLEAN_DOCS = [(i, prose(i, 30)) for i in range(200, 300)]


def staged(spark, folder):
    """Run the pipeline on the synthetic corpus and return each filter stage's output and the packed rows."""
    labels = (
        [(i, 1) for i, _ in TOXIC_DOCS[:10]]
        + [(i, 0) for i, _ in CLEAN_DOCS[:50]]
        + [(None, 1), (1, None), (100, 0)]
    )
    pq.write_table(
        pa.table(list(zip(*labels)), ["doc_id", "toxic"]), folder / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    docs_df = documents(
        spark,
        TOXIC_DOCS + PLANTED_DOCS + CLEAN_DOCS + edge_case_rows(),
        "n_chars",
        "score",
        "n_hit",
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs_df.columns
        docs_df = store(stage(spark, docs_df, str(folder)))
        assert docs_df.columns == input_columns
        stage_outputs.append(collect_result_rows(docs_df, "doc_id", "text", "n_chars"))
    return stage_outputs, corpus_pipeline.packing(spark, docs_df, str(folder)).collect()


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="module")
def results(spark, sample_dir, small_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), empty_dir / name
        )

    def run_query(query, data_dir):
        return query(spark.newSession(), str(data_dir)).toArrow()

    jobs = {
        "stages": partial(
            staged, spark.newSession(), tmp_path_factory.mktemp("planted")
        ),
        "empty pipeline": partial(run_query, corpus_pipeline.run, empty_dir),
        **{
            name: partial(run_query, getattr(queries, name), small_dir)
            for name in [*REFERENCE_SQL, "packed_sequences"]
        },
        **{
            name: partial(run_query, getattr(queries, name), sample_dir)
            for name in ["page_texts", "toxicity_scores"]
        },
    }
    futures = run_concurrently(jobs)
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, small_dir, name):
    expected = run_duckdb_query(small_dir, REFERENCE_SQL[name])
    assert_same_rows(results(name).select(range(expected.num_columns)), expected)


def test_packed_chunks_match_tokenizer_with_near_optimal_sequence_count(
    results, small_dir
):
    actual = results("packed_sequences").to_pandas()
    expected = []
    for row in run_duckdb_query(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist():
        ids = np.array(encode_with_eos(row["text"]), "<u4")
        chunks = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            [row["doc_id"], i, i * 4096, len(chunk), zlib.crc32(chunk)]
            for i, chunk in enumerate(chunks)
        ]
    assert (
        sorted(
            actual[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist()
        )
        == expected
    )
    assert actual.sequence_id.nunique() <= actual.length.sum() // 4096 + 2


def test_page_texts_extracts_article_blocks(results, sample_dir):
    actual = {row["page_id"]: row for row in results("page_texts").to_pylist()}
    for page in run_duckdb_query(sample_dir, "SELECT * FROM pages").to_pylist():
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        assert actual[page["page_id"]] == {**page, "text": text, "n_chars": len(text)}


def test_toxicity_on_held_out_labels(results, sample_dir):
    scores = results("toxicity_scores").to_pandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        run_duckdb_query(sample_dir, "SELECT * FROM labels").to_pandas()
    )
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.7


def test_each_stage_removes_only_expected_documents(results):
    stage_outputs, packed_rows = results("stages")
    ids = [
        {row[0] for row in rows}
        for rows in [
            TOXIC_DOCS + PLANTED_DOCS + CLEAN_DOCS + edge_case_rows(),
            *stage_outputs,
        ]
    ]
    empty_duplicate_id = edge_case_rows()[1][0]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(dict(TOXIC_DOCS)),
        {2},
        {3, empty_duplicate_id},
        {4},
    ]
    assert (5, prose(5, 50), len(prose(5, 50))) in stage_outputs[-1]
    assert sum(row.length for row in packed_rows) == sum(
        len(encode_with_eos(row[1])) for row in stage_outputs[-1]
    )


def test_pipeline_handles_empty_input(results):
    assert results("empty pipeline").num_rows == 0


def test_cli_writes_results(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, f"{tmp_path}/pages"])
    assert (
        pq.read_table(tmp_path / "pages").num_rows
        == pq.read_table(f"{small_dir}/pages.parquet").num_rows
    )
    np.array([5, 6, 0, 7, 0], "<u2").tofile(tmp_path / "tokens.bin")
    main(
        [
            "token_counts",
            f"{tmp_path}/tokens.bin",
            f"{tmp_path}/counts",
            "--separator",
            "0",
        ]
    )
    assert pq.read_table(tmp_path / "counts")["n_tokens"].to_pylist() == [2, 1]
