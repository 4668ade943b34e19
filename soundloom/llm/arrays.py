"""NumPy helpers for hashing and index ranges."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent ``[start, stop)`` spans and return them sorted."""
    order = np.lexsort((starts, rows))
    rows = rows[order]
    starts = starts[order]
    stops = stops[order]
    row_offsets = rows.astype(np.int64) << 32
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (row_offsets + starts)[1:] > np.maximum.accumulate(
        row_offsets + stops
    )[:-1]
    return (
        rows[is_span_start],
        starts[is_span_start],
        np.maximum.reduceat(stops, np.flatnonzero(is_span_start)),
    )
