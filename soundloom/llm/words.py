"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import hashlib
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np

from soundloom.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

# A tokenization rule is a byte translation table that maps every word delimiter to a space.
# VERBATIM_TABLE: split on ASCII whitespace and leave words unchanged.
VERBATIM_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# NORMALIZE_TABLE: split on non-alphanumeric ASCII characters and lowercase A to Z.
NORMALIZE_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_LANE_BYTES = 8
_LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)
# Words longer than this are hashed individually to avoid many vectorized passes over a few rows.
_LONG_WORD_BYTES = 64
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class WordBatch:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` has ``counts[t]`` words starting at index
    ``firsts[t]``. Hashes depend only on word content, so they are consistent across tasks.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes):
        self.texts = texts
        self.data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(rule)
        is_word_byte = np.frombuffer(self.data, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.stops = boundaries[1::2] + 1
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self._origins)
        self.counts = np.diff(self.firsts)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words in ``[start, stop)``. The range must be non-empty."""
        return self.data[self.starts[start] : self.stops[stop - 1]].split()

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)`` joined by single spaces."""
        return b" ".join(self.between(start, stop))

    def without(
        self, rows: Iterable[int], starts: Iterable[int], stops: Iterable[int]
    ) -> list[str]:
        """Return the original texts with word spans removed. Spans must be sorted, disjoint and relative to their text."""
        segments = [[] for _ in self.texts]
        cursors = [0] * len(self.texts)
        for row, start, stop in zip(rows, starts, stops):
            first_word = self.firsts[row]
            text_offset = self._origins[row]
            segments[row].append(
                self.texts[row][
                    cursors[row] : self.starts[first_word + start] - text_offset
                ]
            )
            cursors[row] = self.stops[first_word + stop - 1] - text_offset
        return [
            b"".join([*parts, text[cursor:]]).decode(errors="replace")
            for parts, text, cursor in zip(segments, self.texts, cursors)
        ]

    def lanes(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=1
        )
        return uint64_view[offsets] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.stops - self.starts
        hashes = mix64(
            self.lanes(self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.lanes(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > _LANE_BYTES]
        for word_idx in pending:
            hashes[word_idx] = int.from_bytes(
                hashlib.blake2b(self.phrase(word_idx, word_idx + 1)).digest()[:8]
            )
        return hashes

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - size + 1, 0))

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word sequence, in constant time per sequence."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial hash prefix sums modulo 2^64, and inverse powers that make range hashes position-independent."""
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(n_words, _GOLDEN_RATIO_INVERSE))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's row, start index and length. A text of 1 to ``size`` words yields one shingle."""
        shingle_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        rows = np.repeat(np.arange(len(self.texts)), shingle_counts)
        return (
            rows,
            concat_ranges(self.firsts[:-1], shingle_counts),
            np.minimum(self.counts, size)[rows],
        )
