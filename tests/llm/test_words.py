import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from soundloom.llm.arrays import merge_spans
from soundloom.llm.batches import slice_batches
from soundloom.llm.words import NORMALIZE_TABLE, VERBATIM_TABLE, WordBatch
from tests.llm.corpora import folded_words, verbatim_words, windows

TEXTS = st.lists(
    st.text("abAB1 \n\t\v.\x00\x1c\x85é ", max_size=30) | st.text("ab", max_size=80),
    max_size=6,
)


@pytest.mark.parametrize(
    ("rule", "split"),
    [(VERBATIM_TABLE, verbatim_words), (NORMALIZE_TABLE, folded_words)],
    ids=["verbatim", "folded"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS, size=st.integers(1, 3))
def test_window_hashes_match_iff_words_match(rule, split, texts, size):
    words = WordBatch([text.encode() for text in texts], rule)
    starts = words.windows(size)
    expected = [
        " ".join(window) for text in texts for window in windows(split(text), size)
    ]
    assert [words.phrase(start, start + size).decode() for start in starts] == expected
    hashes = words.sequence_hashes(starts, size).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_merges_spans_only_within_same_row():
    spans = np.array([[1, 4, 6], [0, 5, 9], [0, 0, 3], [0, 1, 2], [0, 3, 4]]).T
    assert np.transpose(merge_spans(*spans)).tolist() == [
        [0, 0, 4],
        [0, 5, 9],
        [1, 4, 6],
    ]


def test_slice_batches_does_not_split_texts():
    texts = [b"x" * size for size in (0, 900, 10, 5000, 0, 300, 300, 300, 300)]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[:-1])) <= 1000 for batch in batches)
