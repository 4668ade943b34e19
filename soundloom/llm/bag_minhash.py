"""MinHash signatures of multisets, where each slot matches with probability equal to weighted Jaccard similarity.

Implements Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018).
Each element has one Poisson process per weight level, and each point of a process maps to a random
signature slot. A bag includes the levels up to each element's weight, and every slot keeps its
earliest point. Two bags match in a slot if and only if the earliest point of their union belongs to
a level they both include.

Weights are integers, so discretizing them into levels is lossless. Levels are expanded lazily: the
ranges ``(0, 1], (1, 2], (2, 4], ...`` each start as a single process, which is split in half only
when it has a point early enough to affect the signature.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from soundloom.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, find_run_starts
from soundloom.llm.words import NORMALIZE_TABLE, WordBatch

# Number of points sampled per batch when few processes remain active.
_POINT_BATCH_SIZE = 2**14


class Bags(NamedTuple):
    """Multisets in CSR layout: bag ``i`` has the sorted ``elements[bounds[i]:bounds[i + 1]]`` and their weights."""

    bounds: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The bag index of each element."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.diff(np.concatenate([[0], np.cumsum(self.weights)])[self.bounds])


class _Processes(NamedTuple):
    """Poisson processes for an element's weight levels ``(low, low + width]``, each positioned at its next point."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    low: np.ndarray
    width: np.ndarray
    weight: np.ndarray

    def where(self, selection: np.ndarray) -> "_Processes":
        selection = np.flatnonzero(selection)
        return _Processes(*(column[selection] for column in self))


def build_shingle_bags(texts: Sequence[bytes], shingle_size: int) -> Bags:
    """Build a bag of word shingle hashes for each text, weighted by occurrence count."""
    words = WordBatch(texts, NORMALIZE_TABLE)
    rows, starts, lengths = words.shingles(shingle_size)
    hashes = words.sequence_hashes(starts, lengths)
    row_ids = np.arange(len(texts) + 1)
    for start, stop in pairwise(np.searchsorted(rows, row_ids)):
        hashes[start:stop].sort()
    run_starts = find_run_starts(rows, hashes)
    return Bags(
        np.searchsorted(rows[run_starts], row_ids),
        hashes[run_starts],
        np.diff(run_starts, append=len(rows)),
    )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` uint64 values for each bag. Empty bags get all zeros.

    Points are sampled up to a time horizon by which a bag has most likely filled every slot. Bags with
    unfilled slots are retried with double the horizon, so the result does not depend on the initial estimate.
    """
    sizes, rows = bags.sizes, bags.rows
    min_times = np.full(len(sizes) * n_slots, np.inf)
    signatures = np.zeros(len(sizes) * n_slots, np.uint64)
    horizons = n_slots * (np.log(n_slots) + 2.5) / np.maximum(sizes, 1)
    pending = sizes > 0
    while pending.any():
        element_mask = pending[rows]
        roots = _init_root_processes(
            rows[element_mask], bags.elements[element_mask], bags.weights[element_mask]
        )
        for bag, state, time in _generate_points(
            _split_to_single_levels(roots, horizons), horizons
        ):
            slots = bag * n_slots + (
                (state & 0xFFFFFF) * np.uint64(n_slots) >> 24
            ).astype(np.int64)
            np.minimum.at(min_times, slots, time)
            earliest = np.flatnonzero(time == min_times[slots])
            signatures[slots[earliest]] = state[earliest]
        pending &= np.isinf(min_times.reshape(-1, n_slots)).any(axis=1)
        horizons *= 2
    return signatures.reshape(-1, n_slots)


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one hash per LSH band of each signature. Equal values in different bands do not collide."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for band_values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + band_values)
    return hashes.view(np.int64)


def _exponential_wait_times(states: np.ndarray) -> np.ndarray:
    """Derive exponential waiting times from the high 40 bits. The low bits select the signature slot."""
    return -np.log(((states >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _init_root_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Processes:
    counts = 1 + np.frexp(weights - 1)[1]
    indexes = np.repeat(np.arange(len(counts)), counts)
    exponents = concat_ranges(np.zeros_like(counts), counts)
    low = 1 << exponents >> 1
    width = np.maximum(low, 1)
    state = mix64(elements[indexes] + low.astype(np.uint64) * GOLDEN_RATIO_64)
    return _Processes(
        bag_ids[indexes],
        state,
        _exponential_wait_times(state) / width,
        low,
        width,
        weights[indexes],
    )


def _split_to_single_levels(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Bisect processes down to single levels, pruning those past the horizon or above the element's weight.

    Each half is equally likely to inherit the parent's point. The sibling samples a new, later point.
    """
    leaves = []
    while len(processes.bag):
        is_relevant = (processes.low < processes.weight) & (
            processes.time <= horizons[processes.bag]
        )
        leaves.append(processes.where(is_relevant & (processes.width == 1)))
        parent = processes.where(is_relevant & (processes.width > 1))
        half = parent.width // 2
        shift = half * (parent.state & 1).astype(np.int64)
        child = parent._replace(
            state=mix64(parent.state + GOLDEN_RATIO_64),
            low=parent.low + shift,
            width=half,
        )
        seed = mix64(parent.state - GOLDEN_RATIO_64)
        sibling = parent._replace(
            state=seed,
            time=parent.time + _exponential_wait_times(seed) / half,
            low=parent.low + half - shift,
            width=half,
        )
        processes = _Processes(*map(np.concatenate, zip(child, sibling)))
    return _Processes(*map(np.concatenate, zip(*leaves)))


def _generate_points(
    processes: _Processes, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(bag, state, time)`` arrays for all points of single-level processes, up to their horizons."""
    bag = processes.bag
    seed = processes.state
    time = processes.time
    n_sampled = 1
    yield bag, seed, time
    while len(bag):
        batch_size = min(max(1, _POINT_BATCH_SIZE // len(bag)), 1024)
        states = mix64(
            seed
            + np.arange(n_sampled, n_sampled + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        times = time + _exponential_wait_times(states).cumsum(axis=0)
        within_horizon = times <= horizons[bag]
        point_indexes = np.flatnonzero(within_horizon)
        yield np.tile(bag, batch_size)[point_indexes], states.ravel()[
            point_indexes
        ], times.ravel()[point_indexes]
        active = np.flatnonzero(within_horizon[-1])
        bag = bag[active]
        seed = seed[active]
        time = times[-1, active]
        n_sampled = n_sampled + batch_size
