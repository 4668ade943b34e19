"""Bin packing on a histogram of sizes: dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so the input is one count per size up to the capacity,
regardless of the number of items. Each step processes identical bins in bulk.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``per_bin`` same-size items, starting at ``offset``, to each of ``n_bins`` consecutive bins."""

    size: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


class _UnplacedItems:
    """Size histogram of the items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.sizes = sorted(self.counts)

    def take(self, size: int, n_items: int) -> None:
        self.counts[size] -= n_items
        if not self.counts[size]:
            del self.counts[size], self.sizes[bisect_left(self.sizes, size)]

    def largest(self, max_size: int, excluded: list[int]) -> int:
        """Return the size of the largest non-excluded item up to ``max_size``, or 0 if there is none."""
        return next(
            self._items(reversed(range(bisect_right(self.sizes, max_size))), excluded),
            0,
        )

    def fit(
        self, n_items: int, free_space: int, excluded: list[int], above: int = 0
    ) -> bool:
        """Check whether ``n_items`` non-excluded items, each larger than ``above``, fit in ``free_space``."""
        indexes = range(bisect_right(self.sizes, above), len(self.sizes))
        smallest = list(islice(self._items(indexes, excluded), n_items))
        return len(smallest) == n_items and sum(smallest) <= free_space

    def fullest_pair(self, free_space: int, excluded: list[int]) -> int:
        """Return the largest combined size of two non-excluded items that fit in ``free_space``."""
        smaller_sizes = set(
            self._items(range(bisect_right(self.sizes, free_space // 2)), excluded)
        )
        return max(
            size + self.largest(free_space - size, [*excluded, size])
            for size in smaller_sizes
        )

    def _items(
        self, indexes: Iterator[int] | range, excluded: list[int]
    ) -> Iterator[int]:
        """Iterate over non-excluded item sizes, capped at three per size because no dominance check needs more."""
        sizes = (self.sizes[i] for i in indexes)
        return chain.from_iterable(
            repeat(size, min(self.counts[size] - excluded.count(size), 3))
            for size in sizes
        )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign a bin to every item in a histogram of sizes from 1 to ``capacity``. Bins are numbered from 0."""
    fixed_bins, remaining_counts = reduce_instance(counts, capacity)
    placements, n_bins = [], 0
    for sizes, n_copies in fixed_bins:
        placements += [
            Placement(size, n_bins, n_copies, 1, sum(sizes[:i]))
            for i, size in enumerate(sizes)
        ]
        n_bins += n_copies
    return placements + best_fit_decreasing(remaining_counts, capacity, n_bins)


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[list[int], int]], Counter]:
    """Return bins that belong to some optimal packing, with their multiplicities, and the remaining item counts.

    Implements the reduction from Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin
    Packing Problem" (1990). Removing items only eliminates alternatives, so a dominating set remains
    dominating while items of its sizes are available.
    """
    unplaced = _UnplacedItems(counts)
    fixed_bins = []
    prev_n_fixed = -1
    while len(fixed_bins) > prev_n_fixed:
        prev_n_fixed = len(fixed_bins)
        for size in unplaced.sizes[::-1]:
            while unplaced.counts[size] and (
                sizes := _find_dominating_set(unplaced, size, capacity - size)
            ):
                required_counts = Counter(sizes)
                n_copies = min(
                    unplaced.counts[item_size] // count
                    for item_size, count in required_counts.items()
                )
                for item_size, count in required_counts.items():
                    unplaced.take(item_size, count * n_copies)
                fixed_bins.append((sizes, n_copies))
    return fixed_bins, unplaced.counts


def _find_dominating_set(
    unplaced: _UnplacedItems, size: int, free_space: int
) -> list[int] | None:
    """Find up to three items, including one of ``size``, that dominate every other way to fill its bin.

    A set dominates another if the other can be partitioned into subsets that each fit within a distinct
    item of the first. Swapping the subsets for those items never increases the number of bins.
    """
    second_size = unplaced.largest(free_space, [size])
    if not second_size:
        return [size]
    if second_size == free_space or not unplaced.fit(2, free_space, [size]):
        return [size, second_size]
    if unplaced.fit(3, free_space, [size]):
        return None
    third_size = unplaced.largest(free_space - second_size, [size, second_size])
    if third_size:
        return (
            None
            if unplaced.fit(2, free_space, [size], above=third_size)
            else [size, second_size, third_size]
        )
    return (
        [size, second_size]
        if unplaced.fullest_pair(free_space, [size]) <= second_size
        else None
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int, first_bin: int = 0
) -> list[Placement]:
    """Assign each item, largest first, to the fullest bin it fits in, opening a new bin if needed."""
    placements = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)

    def add_open_bins(free_space: int, start_bin: int, n_bins: int) -> None:
        if free_space and n_bins:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((start_bin, n_bins))

    add_open_bins(capacity, first_bin, sum(counts.values()))
    for size, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_fit_index = bisect_left(free_spaces, size)
            free_space = free_spaces[best_fit_index]
            start_bin, n_bins = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
            # A bin that receives an item remains the best fit for that size until no more fit.
            per_bin = min(free_space // size, n_remaining)
            n_used_bins = min(n_bins, n_remaining // per_bin)
            placements.append(
                Placement(size, start_bin, n_used_bins, per_bin, capacity - free_space)
            )
            add_open_bins(free_space - per_bin * size, start_bin, n_used_bins)
            add_open_bins(free_space, start_bin + n_used_bins, n_bins - n_used_bins)
            n_remaining -= n_used_bins * per_bin
    return placements
