"""Detect and remove evaluation benchmark contamination in training documents."""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, flatten, pmod, struct, xxhash64

from soundloom.functions.sql_text import quoted
from soundloom.llm.arrays import merge_spans
from soundloom.llm.batches import (
    Columns,
    entries,
    group_into_lists,
    per_text,
    share,
    text_bytes,
)
from soundloom.llm.documents import SPANS_TYPE, digest, with_struct_fields, join_results
from soundloom.llm.words import NORMALIZE_TABLE, WordBatch
from soundloom.operators.joins import size_in_bytes
from soundloom.workspace import scratch, store

_HIT_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "hit_spans": SPANS_TYPE,
    "item_ids": "array<string>",
}


class BenchmarkNgramIndex:
    """Hash index of benchmark word n-grams. Retains the normalized text to rule out hash collisions."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        words = WordBatch(
            [b" ".join(text.translate(NORMALIZE_TABLE).split()) for text in texts],
            NORMALIZE_TABLE,
        )
        item_indices, starts, lengths = words.shingles(window)
        hashes = words.sequence_hashes(starts, lengths)
        order = np.argsort(hashes)
        self._item_ids = item_ids
        self._data = words.data
        self._lengths = np.unique(lengths).tolist()
        self._hashes = hashes[order]
        sources = item_indices, words.starts[starts], words.stops[starts + lengths - 1]
        self._sources = np.stack(
            [column[order].astype(np.uint32) for column in sources], axis=1
        )
        self._shift = 60 - len(hashes).bit_length()

    @cached_property
    def _occupied(self) -> np.ndarray:
        """Bitmap of indexed hash prefixes, used as a prefilter that rejects most lookups."""
        occupied = np.zeros(2 ** (64 - self._shift), bool)
        occupied[self._hashes >> self._shift] = True
        return occupied

    def occurrences(self, words: WordBatch) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start word index, length and benchmark item ids of each verified n-gram match."""
        ids_by_phrase: dict[bytes, frozenset] = {}
        for length in self._lengths:
            starts = words.windows(length)
            hashes = words.sequence_hashes(starts, length)
            candidates = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self._hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            for i in np.flatnonzero(low < high):
                start = starts[candidates[i]]
                phrase = words.phrase(start, start + length)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = frozenset(
                        self._item_ids[item_index]
                        for item_index, byte_start, byte_stop in self._sources[
                            low[i] : high[i]
                        ].tolist()
                        if self._data[byte_start:byte_stop] == phrase
                    )
                if ids_by_phrase[phrase]:
                    yield start, length, ids_by_phrase[phrase]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add the benchmark overlap columns ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``.

    Each benchmark item is split into n-grams of ``window`` words; a shorter item is a single n-gram.
    Matching ignores ASCII case and punctuation. A word is a hit if any matching n-gram covers it.
    ``item_ids`` holds the distinct ids of the matched items, sorted as strings.

    The benchmark's size is computed first. If it fits in ``shard_bytes``, it is broadcast whole and the
    documents are not shuffled. Otherwise it is broadcast shard by shard, with one document scan each.

    All rows are returned, including duplicates. Null and empty texts have no words in either input.
    An item with a null id still produces hits but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        col(quoted(item_id_col)).cast("string").alias("id"),
        text_bytes(item_text_col).alias("text"),
    ).distinct()
    n_shards = max(1, math.ceil(size_in_bytes(items) / shard_bytes))
    text = text_bytes(text_col)

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("id", "text"), n_shards) == shard
        ).toArrow()
        ngram_index = BenchmarkNgramIndex(
            shard_items["id"].to_pylist(), shard_items["text"].to_pylist(), window
        )
        scan = partial(_scan_batch, share(docs.sparkSession, ngram_index))
        return with_struct_fields(df, per_text(scan, _HIT_FIELDS, text))

    if n_shards == 1:
        return scan_shard(docs, 0)
    with scratch(docs.sparkSession) as materialize:
        shard_hits = (
            materialize(
                scan_shard(docs, shard)
                .where("n_hit > 0")
                .select(digest(text).alias("key"), "hit_spans", "item_ids")
            )
            for shard in range(n_shards)
        )
        agg_exprs = (
            flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
        )
        hits = store(reduce(DataFrame.union, shard_hits).groupBy("key").agg(*agg_exprs))
    merged = per_text(
        _merge_shards, _HIT_FIELDS, text, spans=col("hit_spans"), items=col("item_ids")
    )
    return with_struct_fields(join_results(docs, digest(text), hits), merged)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows with no benchmark hits, unchanged. ``options`` are passed to ``find_contamination``."""
    packed_df = docs.select(
        struct("*").alias("row"), col(quoted(text_col)).alias("text")
    )
    return (
        find_contamination(packed_df, benchmark, **options)
        .where("n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the result of ``find_contamination`` with the matched words removed from each text."""

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"].to_pylist(), NORMALIZE_TABLE)
        return {text_col: words.without(*entries(batch["spans"], "start", "stop"))}

    annotated_df = find_contamination(docs, benchmark, text_col=text_col, **options)
    return with_struct_fields(
        annotated_df,
        per_text(
            remove_spans,
            {text_col: "string"},
            text_bytes(text_col),
            spans=col("hit_spans"),
        ),
    )


def _scan_batch(windows: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"].to_pylist(), NORMALIZE_TABLE)
    hits = list(windows.value.occurrences(words))
    starts, lengths = np.array([hit[:2] for hit in hits], np.int64).reshape(-1, 2).T
    rows = words.rows_of(starts)
    id_sets_by_row = [set() for _ in words.texts]
    for row, (_, _, item_ids) in zip(rows, hits):
        id_sets_by_row[row].add(item_ids)
    starts = starts - words.firsts[rows]
    return _build_hit_columns(
        words,
        rows,
        starts,
        starts + lengths,
        [set().union(*id_sets) for id_sets in id_sets_by_row],
    )


def _merge_shards(batch: pa.RecordBatch) -> Columns:
    item_ids = [set(ids or ()) for ids in batch["items"].to_pylist()]
    return _build_hit_columns(
        WordBatch(batch["text"].to_pylist(), NORMALIZE_TABLE),
        *entries(batch["spans"], "start", "stop"),
        item_ids
    )


def _build_hit_columns(
    words: WordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    item_ids: list[set],
) -> Columns:
    rows, starts, stops = merge_spans(rows, starts, stops)
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(rows, stops - starts, len(item_ids)).astype(np.int64),
        "hit_spans": group_into_lists(
            rows, len(item_ids), {"start": starts, "stop": stops}
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }
