import os
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from soundloom.llm import tokenizer
from soundloom.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_instance
from soundloom.llm.packing import pack, assemble_sequences, tokenize_and_chunk
from soundloom.llm.queries import TOKENIZER_FILE
from soundloom.llm.tokenizer import TextEncoder
from tests.llm.corpora import documents, sort_rows, edge_case_rows, prose


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_eos(text, name=TOKENIZER_FILE):
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        1,
    ]


@cache
def fewest_bins(sizes, capacity):
    if not sizes:
        return 0
    other_indices = range(1, len(sizes))
    return 1 + min(
        fewest_bins(tuple(sizes[i] for i in other_indices if i not in subset), capacity)
        for n in range(len(sizes))
        for subset in combinations(other_indices, n)
        if sizes[0] + sum(sizes[i] for i in subset) <= capacity
    )


def group_by_bin(placements):
    bins = defaultdict(list)
    for placement in sorted(placements, key=lambda placement: placement.offset):
        for bin_id in range(
            placement.first_bin, placement.first_bin + placement.n_bins
        ):
            assert sum(bins[bin_id]) == placement.offset
            bins[bin_id] += [placement.size] * placement.per_bin
    assert sorted(bins) == list(range(len(bins)))
    return list(bins.values())


@settings(deadline=None, database=None, max_examples=400)
@given(sizes=st.lists(st.integers(3, 20), max_size=9))
def test_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining = reduce_instance(Counter(sizes), 24)
    assert sum(n for _, n in fixed_bins) + fewest_bins(
        tuple(remaining.elements()), 24
    ) == fewest_bins(tuple(sizes), 24)
    bins = group_by_bin(plan_bins(Counter(sizes), 24))
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 24 for items in bins
    )


@settings(deadline=None, database=None)
@given(sizes=st.lists(st.integers(1, 20), max_size=60))
def test_bulk_best_fit_matches_sequential_best_fit(sizes):
    loads = [0] * len(sizes)
    for size in sorted(sizes, reverse=True):
        loads[loads.index(max(load for load in loads if load + size <= 20))] += size
    assert sorted(
        map(sum, group_by_bin(best_fit_decreasing(Counter(sizes), 20)))
    ) == sorted(filter(None, loads))


def test_reduction_fixes_dominant_singles_pairs_and_triples_for_large_counts():
    count = 10**12
    fixed_bins, remaining = reduce_instance(
        {100: count, 70: count, 30: count, 51: count, 26: count, 22: 9 * count}, 100
    )
    assert (fixed_bins, remaining) == (
        [([100], count), ([70, 30], count), ([51, 26, 22], count)],
        {22: 8 * count},
    )


@pytest.mark.parametrize(
    ("name", "by_word", "cache_bytes"),
    [
        (TOKENIZER_FILE, True, 2**20),
        (TOKENIZER_FILE, True, 0),
        ("byte_bpe_50k.json", False, 0),
    ],
)
def test_encoder_matches_full_text_tokenization(
    name, by_word, cache_bytes, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", cache_bytes)
    texts = [
        "",
        "  ",
        " It's 12  o'Clock.\r\n",
        "ΟΔΟΣ İ e \u0301 é a b\x1cc\x85d\0",
        "a<|endoftext|> b",
        "it's 's",
    ]
    encoder = TextEncoder(name, by_word)
    for start in (3, 0, 1):
        ids, counts = encoder.encode(pa.array(texts, pa.binary())[start:], 1)
        actual = [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
        assert actual == [encode_with_eos(text, name) for text in texts[start:]]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((i, prose(i, i * 3)) for i in range(60)),
        (70, "a " * 255),
        (71, "a " * 256),
        *edge_case_rows(),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows, "piece"),
        TextEncoder(TOKENIZER_FILE, by_word=True),
        1,
        256,
    )
    packed_df = pack(
        chunks_df.selectExpr("*", "'x' AS offset", "'x' AS _number", "'x' AS _range"),
        ["doc_id"],
        256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
            row._range,
        )
        for row in packed_df.collect()
    ]
    encoded = [(doc_id, encode_with_eos(text)) for doc_id, text in rows]
    expected = [
        (i, start // 256, start, ids[start : start + 256], "x")
        for i, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    total_tokens = sum(len(ids) for _, ids in encoded)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= total_tokens // 256 + 2


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        pack(
            tokenize_and_chunk(documents(spark, []), TextEncoder(TOKENIZER_FILE), 1),
            ["doc_id"],
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.sql("SELECT explode(array(5, NULL, 11)) AS length"), [], 10)
