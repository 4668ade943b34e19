"""Turning texts into token ids inside tasks."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The cache is searched once for each slice of texts, so slices should be large.
TOKENIZER_SLICE_BYTES = 4 * 2**20

# Bytes of words and ids that a worker remembers. Words beyond them are encoded again when they recur.
_CACHE_BYTES = 48 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """A tokenizer file of the ``tokenizers`` library, to be broadcast. It adds no special tokens.

    A relative ``path`` is looked up in the folder that ``TOKENIZER_DIR`` names. Set ``by_word`` for
    a tokenizer that drops white space and never looks across it; then each distinct word is encoded
    only once. With ``plain_specials``, the name of a special token in a text is ordinary text.
    """

    def __init__(self, path: str, by_word: bool = False, plain_specials: bool = False):
        self._definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            "utf-8"
        )
        self._by_word = by_word
        self._plain_specials = plain_specials
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(
        self, texts: pa.BinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and how many each text has."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.view(pa.string()))
            coded = words.flatten().view(pa.binary()).dictionary_encode()
            ids = self._remembered(coded.dictionary).take(coded.indices)
            bounds = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            ids = self._encoded(texts)
            bounds = ids.offsets.to_numpy()
        return (
            np.insert(ids.flatten().to_numpy(), bounds[1:], end_id),
            np.diff(bounds).astype(np.int64) + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def _encoded(self, texts: pa.BinaryArray) -> pa.ListArray:
        encode = self._tokenizer.encode
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            (encode(text, add_special_tokens=False).ids for text in decoded),
            _TOKEN_IDS_TYPE,
        )

    def _remembered(self, words: pa.BinaryArray) -> pa.ListArray:
        """The ids of distinct words, from the cache where it has them."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        cached = np.flatnonzero(matches >= 0)
        slots[matches[cached]] = np.arange(len(cached))
        new = np.flatnonzero(slots < 0)
        slots[new] = len(cached) + np.arange(len(new))
        new_words = words.take(new)
        new_ids = self._encoded(new_words)
        ids = pa.concat_arrays([self._ids.take(cached), new_ids]).take(slots)
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                pa.concat_arrays([self._ids, new_ids]),
            )
        # Arrow's allocator would otherwise hold on to every outgrown copy of the cache for a while.
        pa.default_memory_pool().release_unused()
        return ids
