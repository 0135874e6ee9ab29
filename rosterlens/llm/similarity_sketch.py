"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017), vectorised over many sets."""

import math

import numpy as np

from rosterlens.llm.text_arrays import mix64

_EMPTY = np.iinfo(np.uint64).max
_ROUND_SHIFT = 48


def sketch_sets(elements: np.ndarray, set_sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return a similarity sketch for each set, as a row of ``n_bins`` values.

    Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.

    ``elements`` holds the concatenated hashes of all sets. Each round hashes every element to a
    bin and a value, and each bin keeps its minimum; earlier rounds produce smaller values. A set is
    done once all its bins are filled, after about ``size + n_bins * log(n_bins)`` hash evaluations.
    The last ``n_bins`` rounds each target one bin, so every non-empty set fills them all. An
    element maps to one bin per round, which keeps the match count as concentrated as it is for
    independent MinHash values, and more so for small sets.
    """
    sketches = np.full((len(set_sizes), n_bins), _EMPTY, np.uint64)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    for round_idx, salt in enumerate(mix64(np.arange(2 * n_bins))):
        if not len(elements):
            break
        hashes = mix64(elements ^ salt)
        bin_ids = ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        values = hashes >> (64 - _ROUND_SHIFT) | np.uint64(round_idx << _ROUND_SHIFT)
        flat_idx = set_ids * n_bins + (
            bin_ids if round_idx < n_bins else round_idx - n_bins
        )
        np.minimum.at(sketches.reshape(-1), flat_idx, values)
        has_empty_bins = (sketches.max(axis=1) == _EMPTY)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each LSH band of ``band_rows`` consecutive values, salted with the band index."""
    bands = sketches.reshape(len(sketches), -1, band_rows)
    keys = mix64(np.arange(bands.shape[1]))
    for row in range(band_rows):
        keys = mix64(keys ^ bands[:, :, row])
    return keys


def bands_needed(threshold: float, band_rows: int, max_miss_rate: float) -> int:
    """Return the fewest LSH bands that cap false negatives at ``threshold`` to ``max_miss_rate``."""
    p_match = threshold**band_rows
    n_bands = (
        1 if p_match == 1 else math.ceil(math.log(max_miss_rate) / math.log1p(-p_match))
    )
    if 2 * n_bands * band_rows >= 1 << (64 - _ROUND_SHIFT):
        raise ValueError(
            f"a threshold of {threshold} needs bands of fewer than {band_rows} rows"
        )
    return n_bands
