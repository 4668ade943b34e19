"""Suffix automaton for substring matching against a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce


class SuffixAutomaton:
    """A generalised suffix automaton (Blumer et al., 1987), with state 0 for the empty string.

    Each state represents the substrings that share a set of end positions. ``ends`` lists those
    positions per state as ``(sequence index, exclusive end offset)`` pairs. ``completed`` lists the
    indices of the sequences that are suffixes of the state's longest string.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        final_states = [reduce(self._extend, sequence, 0) for sequence in sequences]

        self.completed: list[list[int]] = [[] for _ in self._moves]
        for sequence_idx, state in enumerate(final_states):
            self.completed[state].append(sequence_idx)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self.completed[state] += self.completed[self._links[state]]

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                while state > 0:
                    self.ends[state].append((sequence_idx, length))
                    state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(state, length)`` for the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._split(state, token)
        new_state = self._add({}, 0, self._lengths[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning if needed."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
