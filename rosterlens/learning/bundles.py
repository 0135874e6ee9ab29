"""Bit-pack binned features into a few code columns so one histogram update covers many features.

A binary feature has two bins and needs only one bit. Low-cardinality features are therefore packed
into bundles of up to ``BINS`` values, and two bundles form a 16-bit code. The encoding is lossless.
"""

from collections.abc import Iterator

import numpy as np

from rosterlens.learning.tree_nodes import BIN_BITS, BINS

# The first nodes of a tree hold so many rows that it is cheapest to evaluate whole columns there.
COLUMN_NODES = 63


class FeatureBundles:
    """The bit layout of features within the packed codes, derived from their bin ``edges``."""

    def __init__(self, edges: list[list[float]]):
        used_bits, layout = [], []
        for bits in (len(feature_edges).bit_length() for feature_edges in edges):
            bundle = next(
                i for i, used in enumerate([*used_bits, 0]) if used + bits <= BIN_BITS
            )
            used_bits += [0] * (bundle == len(used_bits))
            layout.append((bundle, used_bits[bundle], 1 << bits))
            used_bits[bundle] += bits
        self._bundles, self._offsets, self._sizes = np.array(layout).T
        self._shifts = self._offsets + self._bundles % 2 * BIN_BITS
        self.count = len(used_bits) + len(used_bits) % 2

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Pack ``bins`` into an array of codes indexed by bundle pair and row."""
        codes = np.zeros((self.count // 2, len(bins)), np.uint16)
        for bundle, shift, column in zip(
            self._bundles, self._shifts.tolist(), bins.T, strict=True
        ):
            codes[bundle // 2] |= column.astype(np.uint16) << shift
        return codes

    def leaves(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. The tree's ``nodes`` must be in level order."""
        features = nodes["feature"]
        left = nodes["left"].astype(np.intp)
        num_rows = codes.shape[1]
        columns = self._bundles[features] // 2
        shifts = self._shifts[features]
        masks, thresholds = (
            np.array([self._sizes[features] - 1, nodes["cut"]]) << shifts
        ).astype("u2")
        node_ids = np.zeros(num_rows, np.min_scalar_type(left[:COLUMN_NODES].max() + 1))
        for node in np.flatnonzero(left[:COLUMN_NODES]).tolist():
            goes_right = codes[columns[node]] & masks[node] > thresholds[node]
            child_offsets = goes_right.view(np.uint8) + node_ids.dtype.type(
                left[node] - node
            )
            node_ids += child_offsets * (node_ids == node).view(np.uint8)
        node_ids = node_ids.astype(np.intp)
        active_rows = np.arange(num_rows if left[COLUMN_NODES:].any() else 0)
        while len(
            active_rows := active_rows[left.take(node_ids.take(active_rows)) > 0]
        ):
            current = node_ids.take(active_rows)
            bins = codes.take(
                columns.take(current) * num_rows + active_rows
            ) & masks.take(current)
            node_ids[active_rows] = left.take(current) + (
                bins > thresholds.take(current)
            )
        return node_ids

    def values(
        self, trees: list[np.ndarray], codes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each boosted tree's contribution to the row margins."""
        return (nodes["value"].take(self.leaves(nodes, codes)) for nodes in trees)

    def unbundled(
        self, bundle: int, hist: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Marginalize a bundle's histogram, yielding each feature's index and histogram by bin."""
        for feature in np.flatnonzero(self._bundles == bundle).tolist():
            num_bins = self._sizes[feature]
            feature_hist = np.zeros_like(hist)
            by_bin = hist.reshape(
                *hist.shape[:-1], -1, num_bins, 1 << self._offsets[feature]
            )
            feature_hist[..., :num_bins] = by_bin.sum(axis=(-3, -1))
            yield feature, feature_hist

    def by_feature(self, histograms: np.ndarray) -> np.ndarray:
        """Convert histograms from (node, bundle, label, value) to (node, feature, label, bin)."""
        result = np.empty(
            (len(histograms), len(self._bundles), 2, BINS), histograms.dtype
        )
        for bundle in range(self.count):
            for feature, feature_hist in self.unbundled(bundle, histograms[:, bundle]):
                result[:, feature] = feature_hist
        return result
