"""Character shingling and MinHash signatures for lines.

Shingles are sliced from UTF-16, which allows constant-time access by offset. A line shorter than
the shingle size is treated as a single shingle.
"""

import numpy as np

from rosterlens.llm.text_arrays import GOLDEN_RATIO_64, mix64

_EMPTY = np.iinfo(np.uint64).max


def shingle_hashes(lines: list[bytes], chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all lines and the shingle count per line."""
    decoded = (line.decode(errors="replace") for line in lines)
    utf16_lines = [
        line.encode("utf-16-le").ljust(2 * chars, b"\xff") for line in decoded
    ]
    lengths = np.fromiter(map(len, utf16_lines), np.int64, len(utf16_lines)) // 2
    buffer = b"".join([*utf16_lines, bytes(2 * chars + 8)])
    hashes = np.zeros(lengths.sum(), np.uint64)
    for offset in range(0, 2 * chars, 8):
        chunks = np.ndarray(len(hashes), "<u8", buffer, offset, strides=2)
        hashes ^= chunks << 8 * max(offset + 8 - 2 * chars, 0)
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    hashes *= GOLDEN_RATIO_64
    overrun_indices = (lengths.cumsum()[:, None] - np.arange(1, chars)).ravel()
    return np.delete(hashes, overrun_indices), lengths - chars + 1


def minhash_signatures(lines: list[bytes], chars: int, bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``bins`` values for each line.

    Two signatures match at a position with probability equal to the lines' Jaccard similarity.

    Uses one-permutation MinHash: each shingle is hashed once into one bin, and each bin keeps its
    minimum hash. An empty bin copies the first non-empty bin in its own random probe order
    (Shrivastava, "Optimal densification", 2017).
    """
    hashes, shingle_counts = shingle_hashes(lines, chars)
    bin_indices = np.repeat(np.arange(len(lines)) * bins, shingle_counts)
    bin_indices += ((hashes >> 32) * bins >> 32).view(np.int64)
    min_hashes = np.full(len(lines) * bins, _EMPTY, hashes.dtype)
    np.minimum.at(min_hashes, bin_indices, hashes)
    densified = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY)
    probe_orders = np.argsort(mix64(np.arange(bins * bins)).reshape(bins, bins))
    # Nearly all bins find a donor immediately, so probe in batches that double in size.
    for donor_bins in np.split(
        probe_orders, 1 << np.arange((bins - 1).bit_length()), axis=1
    ):
        bin_offsets = empty_indices % bins
        candidates = min_hashes[
            (empty_indices - bin_offsets)[:, None] + donor_bins[bin_offsets]
        ]
        densified[empty_indices] = candidates[
            np.arange(len(empty_indices)), (candidates != _EMPTY).argmax(axis=1)
        ]
        empty_indices = empty_indices[densified[empty_indices] == _EMPTY]
    return densified.reshape(-1, bins)


def intersection_and_union_sizes(
    left_lines: list[bytes], right_lines: list[bytes], chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set intersection and union sizes for a small batch of line pairs.

    A single sort covers all pairs: each key packs the pair index, a shingle hash and a side bit.
    """
    hashes, shingle_counts = shingle_hashes([*left_lines, *right_lines], chars)
    sides, pair_ids = np.divmod(
        np.arange(len(shingle_counts), dtype=np.uint64), len(left_lines)
    )
    pair_bits = len(left_lines).bit_length()
    keys = np.sort(
        hashes >> pair_bits + 1 << 1
        | (pair_ids << 64 - pair_bits | sides).repeat(shingle_counts)
    )
    sorted_pair_ids = (keys >> 64 - pair_bits).view(np.int64)
    changed_bits = keys[1:] ^ keys[:-1]
    intersection_sizes = np.bincount(
        sorted_pair_ids[1:][changed_bits == 1], minlength=len(left_lines)
    )
    return intersection_sizes, np.bincount(
        sorted_pair_ids[np.append(True, changed_bits > 1)]
    )
