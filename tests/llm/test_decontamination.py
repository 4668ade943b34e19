import numpy as np
import pytest

from soundloom.llm.decontamination import (
    BenchmarkNgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from soundloom.llm.words import NORMALIZE_TABLE, WordBatch
from tests.llm.corpora import (
    documents,
    folded_words,
    sort_rows,
    edge_case_rows,
    prose,
    collect_result_rows,
    windows,
)

QUESTION = prose("question", 25)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (2, QUESTION),
    (3, "Short, item"),
    (4, None),
    (5, "..."),
    (None, "no id"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def brute_force(rows):
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = folded_words(text), set(), set()
        for item_id, item_text in BENCHMARK_ITEMS:
            size = min(10, len(folded_words(item_text))) or 1
            item_ngrams = set(windows(folded_words(item_text), size))
            for i in (
                i
                for i, ngram in enumerate(windows(words, size))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("shard_bytes", [2**20, 200], ids=["whole", "in shards"])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    words = QUESTION.split()
    texts = [f"a {', '.join(words[3:17]).upper()} short item", " ".join(words[:9])]
    texts += ["short", "item, no ID", QUESTION * 2]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        *edge_case_rows(),
        (7, f"{prose('long', 100_000)} {QUESTION}"),
    ]
    result = find_contamination(
        documents(spark, rows, "n_hit", "item_ids"),
        benchmark(spark),
        shard_bytes=shard_bytes,
    )
    assert collect_result_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(brute_force(rows))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        WordBatch,
        "sequence_hashes",
        lambda self, starts, lengths: np.zeros(len(starts), np.uint64),
    )
    matches = BenchmarkNgramIndex(["x", "y"], [b"a b c", b"b c d"], 2).occurrences(
        WordBatch([b"a c b, c"], NORMALIZE_TABLE)
    )
    assert list(matches) == [(2, 2, {"x", "y"})]


def test_removes_spans_or_documents_without_shuffle(spark):
    docs = documents(
        spark,
        [(1, "Keep this. SHORT item; and this."), (2, "clean"), (3, None)],
        "n_hit",
    )
    cleaned = remove_contaminated_spans(docs, benchmark(spark))
    assert collect_result_rows(cleaned, "doc_id", "text") == [
        (1, "Keep this. ; and this."),
        (2, "clean"),
        (3, ""),
    ]
    filtered = drop_contaminated(docs, benchmark(spark))
    assert collect_result_rows(filtered, "doc_id", "text", "n_hit") == [
        (2, "clean", "n_hit"),
        (3, None, "n_hit"),
    ]
    assert "Exchange" not in filtered._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_result_rows(result, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
