"""A generalised suffix automaton that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions (Blumer et al., 1985).

    ``ends[state]`` lists those positions as (sequence index, position) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._arcs: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._arcs]
        for sequence_index, sequence in enumerate(sequences):
            for position, state, length in self.matching_statistics(
                enumerate(sequence)
            ):
                for suffix_state, _ in self.suffixes(state, length):
                    self.ends[suffix_state].append((sequence_index, position))

    def matching_statistics(
        self, symbols: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """For each (position, symbol) pair, yield the position with the state and length of the
        longest match ending there. Matches never span a skipped position."""
        arcs = self._arcs
        links = self._links
        lengths = self._lengths
        state, length, expected_position = ROOT, 0, 0
        for position, symbol in symbols:
            if position != expected_position:
                state, length = ROOT, 0
            while state != ROOT and symbol not in arcs[state]:
                state = links[state]
                length = lengths[state]
            if symbol in arcs[state]:
                state, length = arcs[state][symbol], length + 1
            expected_position = position + 1
            yield position, state, length

    def suffixes(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield (state, length) for a match and then for each state along its suffix links."""
        while state != ROOT:
            yield state, min(length, self._lengths[state])
            state = self._links[state]

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._arcs[last]:
            return self._exact_target(last, symbol)
        new_state = self._add_state({}, ROOT, self._lengths[last] + 1)
        while last >= ROOT and symbol not in self._arcs[last]:
            self._arcs[last][symbol] = new_state
            last = self._links[last]
        if last >= ROOT:
            self._links[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, source: int, symbol: int) -> int:
        """Return an arc's target state, cloning it if it also represents longer substrings."""
        target = self._arcs[source][symbol]
        length = self._lengths[source] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._arcs[target]), self._links[target], length)
        self._links[target] = clone
        while source >= ROOT and self._arcs[source].get(symbol) == target:
            self._arcs[source][symbol] = clone
            source = self._links[source]
        return clone

    def _add_state(self, arcs: dict[int, int], link: int, length: int) -> int:
        self._arcs.append(arcs)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._arcs) - 1
