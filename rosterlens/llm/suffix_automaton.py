"""Suffix automaton (Blumer et al., 1985) for the repeated substrings of a set of passages."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np


class RepeatAutomaton(NamedTuple):
    """Automaton that accepts the substrings occurring at least twice in its passages.

    A state's transitions range from ``offsets[state]`` to ``offsets[state + 1]``, sorted by their
    64-bit ``symbols``. ``lengths`` holds the length of each state's longest substring, and
    ``links`` its suffix link. All fields are flat buffers that need no deserialisation.
    """

    symbols: bytes
    targets: bytes
    offsets: bytes
    links: bytes
    lengths: bytes

    @classmethod
    def of(
        cls, passages: Iterable[Sequence[int]], counts: Iterable[int]
    ) -> "RepeatAutomaton":
        """Build from passages and their occurrence ``counts``. Substrings never span passages."""
        builder = _Builder()
        for passage, count in zip(passages, counts, strict=True):
            builder.add(passage, count)
        return cls(*(array.tobytes() for array in builder.repeated_part()))

    def matching_statistics(self, text: Iterable[int]) -> Iterator[int]:
        """Yield the length of the longest accepted substring ending at each symbol of ``text``."""
        symbols = memoryview(self.symbols).cast("Q")
        targets, offsets, links, lengths = (
            memoryview(buffer).cast("i") for buffer in self[1:]
        )
        state = match_length = 0
        for symbol in text:
            while True:
                stop = offsets[state + 1]
                idx = bisect_left(symbols, symbol, offsets[state], stop)
                if idx < stop and symbols[idx] == symbol:
                    state = targets[idx]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length


class _Builder:
    """Online builder for a generalised suffix automaton. State 0 represents the empty string."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.endings = [0]

    def add(self, passage: Sequence[int], count: int) -> None:
        transitions = self.moves
        links = self.links
        last = 0
        for symbol in passage:
            if symbol in transitions[last]:
                last = self._exact_successor(last, symbol)
            else:
                state = last
                last = self._new_state({}, 0, self.lengths[last] + 1)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = links[state]
                if state >= 0:
                    links[last] = self._exact_successor(state, symbol)
            self.endings[last] += count

    def repeated_part(self) -> tuple[np.ndarray, ...]:
        """Return the states with at least two end positions, and the transitions between them.

        Every substring of a repeat is also repeated, so suffix links stay within these states.
        """
        links = np.array(self.links, np.int32)
        # Each incoming suffix link adds at least one end position; a lower bound of two is enough.
        keep_mask = (
            np.array(self.endings) + np.bincount(links[1:], minlength=len(links)) > 1
        )
        keep_mask[0], links[0] = True, 0
        new_ids = (np.cumsum(keep_mask) - 1).astype(np.int32)
        transitions = [
            self.moves[state] for state in np.flatnonzero(keep_mask).tolist()
        ]
        sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        symbols = np.fromiter(chain.from_iterable(transitions), np.uint64, len(sources))
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64, len(sources)
        )
        valid_edges = np.flatnonzero(keep_mask[targets])
        valid_edges = valid_edges[
            np.lexsort((symbols[valid_edges], sources[valid_edges]))
        ]
        return (
            symbols[valid_edges],
            new_ids[targets[valid_edges]],
            np.searchsorted(
                sources[valid_edges], np.arange(len(transitions) + 1)
            ).astype(np.int32),
            new_ids[links[keep_mask]],
            np.array(self.lengths, np.int32)[keep_mask],
        )

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol`` of length ``lengths[state] + 1``; clone if needed."""
        transitions, links = self.moves, self.links
        target = transitions[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        links[target] = clone = self._new_state(
            transitions[target].copy(), links[target], length
        )
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.endings.append(0)
        return len(self.moves) - 1
