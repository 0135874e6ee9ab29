"""Greedy string tiling of two token sequences with running Karp-Rabin hashes (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from rosterlens.llm.text_arrays import GOLDEN_RATIO_64

_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous token match between an item and a document."""

    item_start: int
    document_start: int
    length: int


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_tokens: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to ``min_tokens``.

    Each token on either side is used at most once, and tiles may appear in any order. Ties are
    broken by earliest position in the item, then in the document. Each length is found by binary
    search, so repetitive sequences cost no more than others.
    """
    sequences = _TokenSequence(item), _TokenSequence(document)
    tiles = []
    max_length = min(len(item), len(document))
    while max_length >= min_tokens and _filter_to_shared_seeds(*sequences, min_tokens):
        lengths = range(min_tokens, max_length + 1)
        length = lengths[
            bisect_left(lengths, True, key=lambda n: not _has_common_run(*sequences, n))
            - 1
        ]
        tiles += _mark_runs(*sequences, length)
        max_length = length - 1
    return tiles


class _TokenSequence:
    """A token sequence with a mask of marked tokens and the remaining candidate tile starts."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self.starts = np.arange(len(tokens))
        self._running = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), GOLDEN_RATIO_64)),
            out=self._running[1:],
        )
        self._shifts = np.cumprod(np.full(len(tokens), _INVERSE))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each unmarked candidate run of ``length``."""
        stops = np.append(np.flatnonzero(self.marked), len(self.tokens))
        starts = self.starts[
            stops[np.searchsorted(stops, self.starts)] - self.starts >= length
        ]
        sums = self._running[starts + length] - self._running[starts]
        return starts, sums * self._shifts[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a run is unmarked.

        Checking the endpoints is sufficient because earlier tiles are at least as long.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _filter_to_shared_seeds(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> bool:
    """Keep only starts whose run hash occurs in both sequences, and return whether any remain."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.runs(
        length
    ), document.runs(length)
    item.starts = item_starts[np.isin(item_hashes, doc_hashes)]
    document.starts = doc_starts[np.isin(doc_hashes, item_hashes)]
    return len(item.starts) > 0


def _has_common_run(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> bool:
    return not set(item.runs(length)[1].tolist()).isdisjoint(
        document.runs(length)[1].tolist()
    )


def _mark_runs(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> list[Tile]:
    starts_by_hash = defaultdict(deque)
    for doc_start, digest in zip(
        *map(np.ndarray.tolist, document.runs(length)), strict=True
    ):
        starts_by_hash[digest].append(doc_start)
    tiles = []
    for start, digest in zip(*map(np.ndarray.tolist, item.runs(length)), strict=True):
        run = item.tokens[start : start + length]
        candidates = starts_by_hash[digest]
        while candidates and not document.is_free(candidates[0], length):
            candidates.popleft()
        for doc_start in candidates if item.is_free(start, length) else ():
            is_equal = np.array_equal(
                run, document.tokens[doc_start : doc_start + length]
            )
            if is_equal and document.is_free(doc_start, length):
                item.marked[start : start + length] = document.marked[
                    doc_start : doc_start + length
                ] = True
                tiles.append(Tile(start, doc_start, length))
                break
    return tiles
