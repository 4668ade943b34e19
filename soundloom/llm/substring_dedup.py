"""Substring deduplication: remove long repeated passages using a compacted de Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a text
is a walk through the graph. A node is a *junction* if walks enter or leave it by different edges, or
if some end there and others continue. There are no branches between junctions, so walks that share
an edge share the whole path containing it. A single join of walks with junctions therefore splits
them into compacted paths and preserves their source positions (Minkin, Pham and Medvedev,
"TwoPaCo", 2017). Duplicate paths are then identified from the words at those positions, so a node
hash collision only causes an unnecessary split.

Most windows in a corpus are unique, and minimizers filter them out of the graph: identical windows
have the same minimizer (*anchor*), so a window whose anchor occurs only once cannot be a duplicate.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    monotonically_increasing_id,
    struct,
)

from soundloom.llm.arrays import GOLDEN_RATIO_64, merge_spans, mix64, find_run_starts
from soundloom.llm.batches import (
    Columns,
    entries,
    group_into_lists,
    per_text,
    flat_map_texts,
    text_bytes,
)
from soundloom.llm.documents import (
    SPANS_TYPE,
    document_key,
    hint_hash_join,
    with_struct_fields,
    join_results,
)
from soundloom.llm.words import VERBATIM_TABLE, WordBatch
from soundloom.workspace import Materializer, scratch, store

_ANCHOR_FIELDS = {
    "key": "binary",
    "anchors": "array<struct<anchor: bigint, start: int, stop: int>>",
}
_WALK_FIELDS = {"key": "binary", "origin": "bigint", "text": "binary"}
_VISIT_FIELDS = {"node": "bigint", "turn": "bigint", "walk": "bigint", "step": "int"}
_PATH_FIELDS = {"path": "binary", "key": "binary", "start": "bigint", "stop": "bigint"}


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including
    the first, within and across documents. Duplicates are detected on the original input. The text
    column is replaced with the remaining text, and ``n_words``, ``n_removed`` and ``removed_spans`` are added.

    Every row is returned. Null texts become empty, and texts shorter than the window are unchanged.
    Ids may be null or non-unique, and duplicate rows count as repeats like any other.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    key = document_key(id_col, text_col)
    with scratch(docs.sparkSession) as materialize:
        paths = find_repeated_paths(
            docs.select(key, text_bytes(text_col).alias("text")), window, materialize
        )
        spans = store(
            paths.groupBy("key").agg(
                collect_set(struct("start", "stop")).alias("removed_spans")
            )
        )
    fields = {
        text_col: "string",
        "n_words": "bigint",
        "n_removed": "bigint",
        "removed_spans": SPANS_TYPE,
    }
    cleaned = per_text(
        partial(_remove_spans, text_col),
        fields,
        text_bytes(text_col),
        spans=col("removed_spans"),
    )
    return with_struct_fields(join_results(docs, key, spans), cleaned)


def find_repeated_paths(
    texts: DataFrame, window: int, materialize: Materializer = store
) -> DataFrame:
    """Return ``(path, key, start, stop)`` for each occurrence of a repeated path in ``(key, text)`` rows."""
    walks = materialize(
        _build_walks(texts, window, materialize).withColumn(
            "walk", monotonically_increasing_id()
        )
    )
    visits = flat_map_texts(
        walks.select("walk", "text"), partial(_visits, window), _VISIT_FIELDS
    )
    junctions = materialize(
        visits.groupBy("node")
        .agg((F.min("turn") != F.max("turn")).alias("branches"))
        .where("branches")
        .select("node")
    )
    split_points = (
        visits.join(hint_hash_join(junctions), "node", "left_semi")
        .groupBy("walk")
        .agg(collect_list(struct("step")).alias("cuts"))
    )
    paths = materialize(
        flat_map_texts(
            walks.join(hint_hash_join(split_points), "walk", "left"),
            partial(_split_into_paths, window),
            _PATH_FIELDS,
        )
    )
    return _filter_duplicated(paths, "path", materialize)


def _build_walks(texts: DataFrame, window: int, materialize: Materializer) -> DataFrame:
    """Extract the maximal text segments in which every window has a repeated anchor."""
    anchors = materialize(
        flat_map_texts(texts, partial(_compute_anchors, window), _ANCHOR_FIELDS)
    )
    candidates = (
        _filter_duplicated(
            anchors.select("key", inline("anchors")), "anchor", materialize
        )
        .groupBy("key")
        .agg(collect_set(struct("start", "stop")).alias("windows"))
    )
    return flat_map_texts(
        texts.join(hint_hash_join(materialize(candidates)), "key"),
        partial(_extract_segments, window),
        _WALK_FIELDS,
    )


def _filter_duplicated(
    df: DataFrame, column: str, materialize: Materializer
) -> DataFrame:
    """Keep the rows whose value in ``column`` occurs more than once."""
    duplicate_values = materialize(
        df.groupBy(column).count().where("count > 1").select(column)
    )
    return df.join(hint_hash_join(duplicate_values), column, "left_semi")


def _compute_anchors(window: int, batch: pa.RecordBatch) -> Columns:
    """Compute each text's anchors (minimizers) and the range of windows that share each one."""
    words = WordBatch(batch["text"].to_pylist(), VERBATIM_TABLE)
    anchor_length = window // 2
    positions = np.arange(max(len(words.starts) - anchor_length + 1, 0))
    hashes = words.sequence_hashes(positions, anchor_length)
    # Pack the position into the low bits, so the minimum also gives the argmin (leftmost on ties).
    minima = _sliding_minimum(
        hashes >> 32 << 32 | positions.astype(np.uint64), window - anchor_length + 1
    )
    windows = words.windows(window)
    anchor_positions = (minima[windows] & 0xFFFFFFFF).astype(np.int64)
    run_starts = find_run_starts(anchor_positions)
    rows = words.rows_of(windows[run_starts])
    starts = windows[run_starts] - words.firsts[rows]
    anchors = {
        "anchor": hashes[anchor_positions[run_starts]].view(np.int64),
        "start": starts.astype(np.int32),
        "stop": (starts + np.diff(run_starts, append=len(windows))).astype(np.int32),
    }
    return {"key": batch["key"], "anchors": group_into_lists(rows, len(batch), anchors)}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(window: int, batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"].to_pylist(), VERBATIM_TABLE)
    rows, starts, stops = merge_spans(*entries(batch["windows"], "start", "stop"))
    row_offsets = words.firsts[rows]
    byte_ranges = zip(
        words.starts[row_offsets + starts],
        words.stops[row_offsets + stops + window - 2],
    )
    return {
        "key": batch["key"].take(rows),
        "origin": starts,
        "text": [words.data[start:stop] for start, stop in byte_ranges],
    }


def _visits(window: int, batch: pa.RecordBatch) -> Columns:
    """Emit the nodes along each walk. ``turn`` is a hash of the visit's incoming and outgoing edges."""
    words = WordBatch(batch["text"].to_pylist(), VERBATIM_TABLE)
    # Edge hashes indexed by first word. Zero marks no edge, before a walk's start and after its end.
    edges = np.zeros(len(words.starts), np.uint64)
    windows = words.windows(window)
    edges[windows] = words.sequence_hashes(windows, window)
    nodes = words.windows(window - 1)
    rows = words.rows_of(nodes)
    return {
        "node": words.sequence_hashes(nodes, window - 1).view(np.int64),
        "turn": mix64(edges[nodes - 1] * GOLDEN_RATIO_64 + edges[nodes]).view(np.int64),
        "walk": batch["walk"].take(rows),
        "step": nodes - words.firsts[rows],
    }


def _split_into_paths(window: int, batch: pa.RecordBatch) -> Columns:
    """Split each walk at its junctions into paths, each identified by a digest of its source words."""
    words = WordBatch(batch["text"].to_pylist(), VERBATIM_TABLE)
    walks = np.arange(len(batch))
    rows, steps = entries(batch["cuts"], "step")
    rows = np.concatenate([rows, walks, walks])
    steps = np.concatenate([steps, np.zeros_like(walks), words.counts - window + 1])
    nodes = np.unique(words.firsts[rows] + steps)
    rows = words.rows_of(nodes)
    same_walk = rows[:-1] == rows[1:]
    rows = rows[1:][same_walk]
    starts = nodes[:-1][same_walk]
    stops = nodes[1:][same_walk] + window - 1
    offsets = batch["origin"].to_numpy()[rows] - words.firsts[rows]
    return {
        "path": [
            hashlib.blake2b(text, digest_size=16).digest()
            for text in map(words.phrase, starts, stops)
        ],
        "key": batch["key"].take(rows),
        "start": starts + offsets,
        "stop": stops + offsets,
    }


def _remove_spans(text_col: str, batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"].to_pylist(), VERBATIM_TABLE)
    rows, starts, stops = merge_spans(*entries(batch["spans"], "start", "stop"))
    return {
        text_col: words.without(rows, starts, stops),
        "n_words": words.counts,
        "n_removed": np.bincount(rows, stops - starts, len(batch)).astype(np.int64),
        "removed_spans": group_into_lists(
            rows, len(batch), {"start": starts, "stop": stops}
        ),
    }
