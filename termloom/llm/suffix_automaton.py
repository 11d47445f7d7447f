"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of several token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions, which are all suffixes of the longest one."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self._spelled: list[list[int]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                for suffix in self._suffixes(state):
                    self._ends[suffix].append((sequence_index, end))
                if end == len(sequence):
                    self._spelled[state].append(sequence_index)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the ``(state, length)`` of the longest substring that ends at each token and occurs in a sequence."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def whole_sequences(self, state: int, length: int) -> list[int]:
        """Return the indices of the sequences that are suffixes of the matched substring."""
        sequence_indices = []
        while state != ROOT:
            if self._lengths[state] <= length:
                sequence_indices += self._spelled[state]
            state = self._links[state]
        return sequence_indices

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each ``(sequence, end)`` to the length of its common suffix with the match, if at least ``min_length``."""
        match_lengths = {}
        for suffix in self._suffixes(state):
            if (n_tokens := min(length, self._lengths[suffix])) < min_length:
                break
            for position in self._ends[suffix]:
                match_lengths.setdefault(position, n_tokens)
        return match_lengths

    def _suffixes(self, state: int) -> Iterator[int]:
        while state != ROOT:
            yield state
            state = self._links[state]

    def _extend(self, last: int, token: int) -> int:
        """Extend a prefix by one token and return its state. An earlier sequence may already contain that substring."""
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, ROOT, self._lengths[last] + 1)
        while last >= ROOT and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._links[last]
        if last >= ROOT:
            self._links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, source: int, token: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``token``, cloning a state if needed."""
        target = self._moves[source][token]
        length = self._lengths[source] + 1
        if self._lengths[target] == length:
            return target
        clone = self._links[target] = self._add_state(
            dict(self._moves[target]), self._links[target], length
        )
        while source >= ROOT and self._moves[source].get(token) == target:
            self._moves[source][token] = clone
            source = self._links[source]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._moves) - 1
