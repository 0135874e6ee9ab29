"""Select the subset of suffixes that must be sorted to find every repeated window in a text.

Each byte window has one anchor (a minimizer): the position, among its leading positions, whose next
eight bytes have the lowest hash. Equal windows have anchors at equal offsets, and adjacent windows
usually share an anchor, so only about one suffix per ``window / 4`` bytes is needed.
"""

from typing import NamedTuple

import numpy as np

from rosterlens.llm.text_arrays import GOLDEN_RATIO_64, PackedTexts, mix64

_POSITION_BITS = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Anchors as parallel arrays. An anchor's windows cover ``start`` to ``stop`` of its text."""

    owner: np.ndarray
    start: np.ndarray
    position: np.ndarray
    stop: np.ndarray
    seed: np.ndarray


def seed_length(window: int) -> int:
    """Return how many bytes starting at an anchor lie in all its windows (about half a window)."""
    return window // 16 * 8


def find_anchors(texts: PackedTexts, window: int) -> Anchors:
    """Return the anchors and seed hashes of all windows that do not cross a text boundary."""
    minimizers = _min_hash_positions(texts, window - seed_length(window) + 1)
    has_window = texts.lengths >= window
    range_starts = texts.starts[has_window]
    range_stops = range_starts + texts.lengths[has_window] - window + 1

    is_boundary = np.zeros(len(texts.raw), bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[range_starts] = is_boundary[range_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(texts.starts, boundaries[:-1], side="right") - 1
    stops = boundaries[1:] - 1 + window - texts.starts[text_ids]
    in_bounds = stops <= texts.lengths[text_ids]

    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    positions = (minimizers[starts] & _POSITION_BITS).astype(np.int64)
    seeds = np.zeros(len(positions), np.uint64)
    for offset in range(0, seed_length(window), 8):
        seeds = mix64(seeds ^ texts.octets[positions + offset])
    text_starts = texts.starts[text_ids]
    return Anchors(
        text_ids,
        starts - text_starts,
        positions - text_starts,
        stops[in_bounds],
        seeds.view(np.int64),
    )


def _min_hash_positions(texts: PackedTexts, width: int) -> np.ndarray:
    """Return the minimum hash, packed with its first position, per sliding window of ``width``."""
    keys = texts.octets * GOLDEN_RATIO_64
    keys &= ~_POSITION_BITS
    keys |= np.arange(len(keys), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys
