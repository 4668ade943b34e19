"""Detect license names and notices in text, including modified notices."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soundloom.llm.arrays import merge_spans
from soundloom.llm.batches import Columns, per_text, share, text_bytes
from soundloom.llm.documents import with_struct_fields
from soundloom.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from soundloom.llm.suffix_automaton import SuffixAutomaton
from soundloom.llm.words import NORMALIZE_TABLE, WordBatch

_LICENSE_FIELDS = {
    "n_words": "bigint",
    "license_spans": "array<struct<start: bigint, stop: bigint, label: string, name: string, coverage: double>>",
}

# Number of leading hash bits used to index the lookup table of template bigrams.
_BIGRAM_HASH_BITS = 22


class LicenseSpan(NamedTuple):
    """A word range matching a license ``name`` or, if ``name`` is empty, all or part of a license notice."""

    start: int
    stop: int
    label: str
    name: str
    coverage: float


class _MatchChain(NamedTuple):
    """An ordered chain of matches spanning ``start`` to ``stop`` in the text and ending at ``end`` in the notice."""

    covered: int
    start: int
    stop: int
    end: int


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    text_col: str = "text",
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``n_words`` and ``license_spans``, the locations of license names and notices in each text.

    ``names`` maps phrases to labels and ``notices`` maps labels to texts; each phrase or text needs at
    least two words. Matching ignores ASCII case and punctuation, so comment markers and line breaks
    have no effect. Each occurrence of a name yields a span with that ``name`` and a ``coverage`` of 1.

    Notices are detected by chaining in-order matches of at least ``min_match`` words, with gaps of at
    most ``max_gap`` words in the text or the notice. A chain covering at least ``min_coverage`` of the
    notice yields a span with an empty name. Where notice matches overlap, only the best is reported.

    All rows are returned, including duplicates, without a shuffle. Null and empty texts have no spans.
    """
    scanner = share(
        docs.sparkSession,
        LicenseScanner(names, notices, min_match, max_gap, min_coverage),
    )
    return with_struct_fields(
        docs,
        per_text(
            lambda batch: scanner.value.scan(batch),
            _LICENSE_FIELDS,
            text_bytes(text_col),
        ),
    )


class LicenseScanner:
    """Match all license names and notices using a single word-level suffix automaton."""

    def __init__(
        self,
        names: Mapping[str, str],
        notices: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        templates = WordBatch(
            [text.encode() for text in [*names, *notices.values()]], NORMALIZE_TABLE
        )
        if min([min_match, *templates.counts]) < 2:
            raise ValueError("Names, notices and matches need at least two words")
        self._names = list(names)
        self._labels = [*names.values(), *notices]
        self._sizes = templates.counts.tolist()
        self._automaton = SuffixAutomaton(
            [templates.between(*bounds) for bounds in pairwise(templates.firsts)]
        )
        self._known_pairs = np.zeros(2**_BIGRAM_HASH_BITS, bool)
        self._known_pairs[_bigram_hashes(templates, templates.windows(2))] = True
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, batch: pa.RecordBatch) -> Columns:
        """Find the license spans in each text. Bigrams absent from all templates cannot match and are skipped."""
        words = WordBatch(batch["text"].to_pylist(), NORMALIZE_TABLE)
        bigram_starts = words.windows(2)
        bigram_starts = bigram_starts[
            self._known_pairs[_bigram_hashes(words, bigram_starts)]
        ]
        segments_by_row = [[] for _ in words.texts]
        for row, start, stop in zip(
            *merge_spans(words.rows_of(bigram_starts), bigram_starts, bigram_starts + 2)
        ):
            segments_by_row[row].append(
                (int(start - words.firsts[row]), words.between(start, stop))
            )
        return {
            "n_words": words.counts,
            "license_spans": [
                segments and self._spans(segments) for segments in segments_by_row
            ],
        }

    def _spans(self, segments: Iterable[tuple[int, list[bytes]]]) -> list[LicenseSpan]:
        spans, matches = [], defaultdict(list)
        for offset, tokens in segments:
            statistics = pairwise(
                [*self._automaton.matching_statistics(tokens), (0, 0)]
            )
            for stop, ((state, length), (_, next_length)) in enumerate(
                statistics, offset + 1
            ):
                for template in self._automaton.completed[state]:
                    if template < len(self._names) and length >= (
                        size := self._sizes[template]
                    ):
                        spans.append(
                            LicenseSpan(
                                stop - size,
                                stop,
                                self._labels[template],
                                self._names[template],
                                1.0,
                            )
                        )
                # A match is maximal if the next word does not extend it.
                if length >= max(next_length, self._min_match):
                    for template, end in self._automaton.ends[state]:
                        if template >= len(self._names):
                            matches[template].append(
                                _MatchChain(length, stop - length, stop, end)
                            )
        return sorted(spans + self._notices(matches))

    def _notices(self, matches: Mapping[int, list[_MatchChain]]) -> list[LicenseSpan]:
        """Return spans that meet the coverage threshold. Overlaps are ranked by matched minus unmatched words."""
        candidates = sorted(
            (
                LicenseSpan(
                    chain.start,
                    chain.stop,
                    self._labels[template],
                    "",
                    chain.covered / size,
                ),
                2 * chain.covered - size,
            )
            for template, size in enumerate(self._sizes)
            for chain in self._chains(matches.get(template, ()))
            if chain.covered / size >= self._min_coverage
        )
        selected: list[tuple[LicenseSpan, int]] = []
        for span, score in candidates:
            if not selected or span.start >= selected[-1][0].stop:
                selected.append((span, score))
            elif score > selected[-1][1]:
                selected[-1] = span, score
        return [span for span, _ in selected]

    def _chains(self, matches: Iterable[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match, in text order."""
        active_chains: list[_MatchChain] = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.stop <= self._max_gap
            ]
            extended_chains = (
                match._replace(
                    covered=chain.covered
                    + min(
                        match.covered, match.end - chain.end, match.stop - chain.stop
                    ),
                    start=chain.start,
                )
                for chain in active_chains
                if chain.stop < match.stop
                and 0 < match.end - chain.end <= match.covered + self._max_gap
            )
            active_chains.append(max([match, *extended_chains]))
            yield active_chains[-1]


def _bigram_hashes(words: WordBatch, starts: np.ndarray) -> np.ndarray:
    return (words.sequence_hashes(starts, 2) >> (64 - _BIGRAM_HASH_BITS)).view(np.int64)
