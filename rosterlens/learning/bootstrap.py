"""Stratified bootstrap samples for each tree, computed on demand and never stored or shuffled.

Row IDs start at 0, with the negative class (retained employees) first. The number of a tree's draws
in the lower half of an ID range is binomial, seeded by that range. By recursively bisecting down to
small blocks, any task can compute the draws for its own rows while the sample size stays exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BLOCK_SIZE = 512


class Bootstrap(NamedTuple):
    """Stratified bootstrap sampler, given the class ``sizes`` and ``draws`` per class and tree."""

    sizes: tuple[int, int]
    draws: tuple[int, int]
    trees: int
    seed: int

    def draws_of(self, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each draw's index into ``row_ids`` and its tree. ``row_ids`` must be ascending."""
        counts = self.copies_of(row_ids, np.arange(self.trees))
        tree_ids, indices = np.nonzero(counts)
        return indices.repeat(counts[tree_ids, indices]), tree_ids.repeat(
            counts[tree_ids, indices]
        )

    def copies_of(self, row_ids: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Count how many times each tree samples each row. Both ID arrays must be ascending."""
        start, stop = tree_ids[0], tree_ids[-1] + 1
        in_bag_counts = np.zeros((stop - start, len(row_ids)), np.int32)
        offset = 0
        for low, size, num_draws in zip(
            (0, self.sizes[0]), self.sizes, self.draws, strict=True
        ):
            blocks = _blocks(
                low, low + size, np.full(self.trees, num_draws), row_ids, self.seed
            )
            for positions, block_size, counts, rng in blocks:
                samples = rng.integers(block_size, size=counts[:stop].sum())[
                    counts[:start].sum() :
                ]
                samples += (np.arange(len(in_bag_counts)) * block_size).repeat(
                    counts[start:stop]
                )
                block_counts = np.bincount(
                    samples, minlength=len(in_bag_counts) * block_size
                ).reshape(-1, block_size)
                indexer = positions if len(positions) < block_size else slice(None)
                in_bag_counts[:, offset : offset + len(positions)] = block_counts[
                    :, indexer
                ]
                offset += len(positions)
        return in_bag_counts.take(tree_ids - start, axis=0)


def _blocks(
    low: int, high: int, counts: np.ndarray, row_ids: np.ndarray, seed: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.random.Generator]]:
    """Recursively bisect ``[low, high)`` and yield the blocks that contain any of ``row_ids``.

    ``counts`` is each tree's number of draws from the range. Each result holds the rows' positions
    within the block, the block size, the per-tree draw counts and the block's random generator.
    """
    start, stop = np.searchsorted(row_ids, (low, high))
    if start == stop:
        return
    rng = np.random.default_rng([seed % 2**64, low, high])
    if high - low <= _BLOCK_SIZE:
        yield row_ids[start:stop] - low, high - low, counts, rng
        return
    middle = (low + high) // 2
    lower_counts = rng.binomial(counts, (middle - low) / (high - low))
    yield from _blocks(low, middle, lower_counts, row_ids, seed)
    yield from _blocks(middle, high, counts - lower_counts, row_ids, seed)
