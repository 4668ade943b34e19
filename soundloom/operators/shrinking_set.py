"""Exact nearest-neighbour search with deletion, run in memory within one task."""

import numpy as np

from soundloom.functions.vectors import SCORE_DECIMALS

_SCORE_SCALE = 10**SCORE_DECIMALS
_LEAF_SIZE = 128
_SENTINEL_SCORE = np.iinfo(np.int64).min // 2


class DeletableKDTree:
    """A k-d tree over the given ``rows`` of a matrix of unit or zero vectors.

    Duplicate vectors are stored once, and their rows are returned in ascending order. A search
    scores the leaf nearest to the query, then only leaves whose bounding box could contain an equal
    or better match. The tree is rebuilt whenever half its rows are removed, to keep the boxes tight.
    """

    def __init__(self, unit_vectors: np.ndarray, rows: np.ndarray):
        self._units = unit_vectors
        self._is_left = np.zeros(len(unit_vectors), bool)
        self._is_left[rows] = True
        self._until_rebuild = 0

    def take_most_similar(self, query: np.ndarray) -> tuple[int, float]:
        """Remove the row with the highest rounded cosine (lowest index on ties) and return ``(row, score)``."""
        if not self._until_rebuild:
            self._build()
        self._until_rebuild -= 1
        leaves = np.zeros(1, int)
        if len(self._vectors) > 1:
            axis_distances = np.maximum(
                np.abs(self._middles - query[:, None]) - self._half_widths, 0
            )
            upper_bounds = _SCORE_SCALE * (
                1 - np.einsum("dl,dl->l", axis_distances, axis_distances) / 2
            )
            lower_bound = self._offers(
                upper_bounds.argmax(keepdims=True), query
            ).max() // len(self._units)
            leaves = np.flatnonzero(upper_bounds >= lower_bound - 1)
        sort_keys = self._offers(leaves, query)
        leaf, slot = divmod(int(sort_keys.argmax()), sort_keys.shape[1])
        scaled_score, tiebreaker = divmod(int(sort_keys[leaf, slot]), len(self._units))
        row = len(self._units) - 1 - tiebreaker
        leaf = leaves[leaf]
        self._is_left[row], self._claims[leaf, slot] = False, self._next_claims[row]
        if len(self._vectors) > 1 and self._claims[leaf].max() == _SENTINEL_SCORE:
            self._middles[:, leaf] = np.inf
        return row, scaled_score / _SCORE_SCALE

    def _offers(self, leaves: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return an integer sort key per vector in ``leaves``: larger for higher scores, then lower row indices."""
        scaled_scores = np.rint((query * _SCORE_SCALE) @ self._vectors[leaves]).astype(
            np.int64
        )
        return scaled_scores * len(self._units) + self._claims[leaves]

    def _build(self) -> None:
        rows = np.flatnonzero(self._is_left)
        self._until_rebuild = len(rows) // 2 if len(rows) > _LEAF_SIZE else len(rows)
        rows = rows[np.lexsort(self._units[rows].T)]
        is_duplicate = np.append(
            False, (self._units[rows[1:]] == self._units[rows[:-1]]).all(axis=1)
        )
        tiebreakers = np.arange(len(self._units))[::-1]
        self._next_claims = np.full(len(self._units), _SENTINEL_SCORE)
        self._next_claims[rows[:-1][is_duplicate[1:]]] = tiebreakers[rows[is_duplicate]]

        leaves = [rows[~is_duplicate]]
        while len(leaves[0]) > _LEAF_SIZE:
            leaves = [half for leaf in leaves for half in self._halves(leaf)]
        # Pad shorter leaves with one of their own vectors; the sentinel keeps padding from being selected.
        padded = np.array([np.resize(leaf, len(leaves[0])) for leaf in leaves])
        is_valid = (
            np.arange(padded.shape[1])
            < np.array([len(leaf) for leaf in leaves])[:, None]
        )
        self._claims = np.where(is_valid, tiebreakers[padded], _SENTINEL_SCORE)
        self._vectors = np.ascontiguousarray(self._units[padded].transpose(0, 2, 1))
        low, high = (
            np.ascontiguousarray(reducer(self._vectors, axis=2).T)
            for reducer in (np.min, np.max)
        )
        self._middles, self._half_widths = (low + high) / 2, (high - low) / 2

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        points = self._units[rows]
        return np.array_split(
            rows[np.argsort(points[:, points.var(axis=0).argmax()])], 2
        )
