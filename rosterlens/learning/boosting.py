"""Gradient boosting at scale, with the model, binning and sampling of MLlib's ``GBTClassifier``.

MLlib keeps per-row objects and scans them all for each level of each tree. Here rows are cached in
blocks of bundled features (see ``bundles``), and tasks build residual histograms by node, bundle
and bundle value. Near the root, only the smaller child's histogram is built, and its sibling's is
derived by subtraction from the parent's. Deeper levels have many histograms, so these are shuffled
and only the best splits are collected to the driver.

The trees match MLlib's, except where rounding in MLlib breaks ties between equally good splits.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from rosterlens.functions.matrices import from_bytes, from_lists
from rosterlens.learning.boosted_trees import BOOSTED_NODE, BoostedTrees
from rosterlens.learning.boosting_draws import FeatureSampler, row_subsample_mask
from rosterlens.learning.bundles import FeatureBundles
from rosterlens.learning.families import Settings
from rosterlens.learning.tree_nodes import BIN_BITS, BINS, node_positions
from rosterlens.session import checkpoint_and_clean_shuffles

# Histograms for the first KEPT_LEVELS levels are kept on the driver. Deeper levels are processed
# in passes of at most NODES_PER_PASS nodes.
KEPT_LEVELS = 6
NODES_PER_PASS = 512

# Residuals are quantized to this step so that their sums are exact regardless of summation order.
_GRAIN = 2.0**-24
_SMALLEST_GAP = 1e-12

_MOST_PAIRED_NODES = 16
_ROWS_PER_TASK = (150_000, 2_000_000)
_BATCHES_PER_BLOCK = 3
_MOST_SUMS_AT_ONCE = 32

# A node's best split, with its ``mean`` residual and each child's ``means`` and class ``counts``.
_CUT = np.dtype(
    [
        ("gain", float),
        ("cut", int),
        ("mean", float),
        ("means", float, 2),
        ("counts", int, (2, 2)),
    ]
)

# A block of rows: feature codes, labels, a subsample bitmask (one bit per tree) and margins.
Block = tuple[np.ndarray, ...]


class BoostingDataset:
    """A training dataset of ``size`` rows of ``label`` and ``bins``, with class ``weights``."""

    def __init__(
        self,
        binned_df: DataFrame,
        edges: list[list[float]],
        size: int,
        weights: tuple[float, float],
        seed: int,
    ):
        self.binned = checkpoint_and_clean_shuffles(binned_df["label", "bins"])
        self.edges = edges
        self._size = size
        self._weights = weights
        self._seed = seed
        self._bundles = FeatureBundles(edges)

    def fit(self, settings: Settings) -> BoostedTrees:
        """Fit the first tree to the labels and each later tree to the log loss pseudo-residuals."""
        rates = settings.learning_rate, settings.row_sample, settings.column_sample
        if settings.trees < 1 or min(settings.depth, *self._weights) < 0:
            raise ValueError("boosting needs a tree, and no negative depth or weight")
        if not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                "the learning rate and the row and column samples must lie in (0, 1]"
            )
        trees = []
        with _persist_temporarily(self._blocks(settings)) as blocks:
            while (num_fitted := len(trees)) < settings.trees:
                # Refresh the cached margins once that is cheaper than traversing the most recent
                # trees on every pass.
                interval = 1 + math.isqrt(
                    (100 + 2 * num_fitted) // max(settings.depth, 1)
                )
                with_margins = blocks.map(
                    partial(_with_margins, self._bundles, trees[:])
                )
                with _persist_temporarily(with_margins) as cached_blocks:
                    for tree_id in range(
                        num_fitted, min(num_fitted + interval, settings.trees)
                    ):
                        residuals = _Residuals(
                            tree_id, trees[num_fitted:], self._bundles
                        )
                        trees.append(self._tree(cached_blocks, residuals, settings))
        return BoostedTrees(trees, self.edges)

    def _blocks(self, settings: Settings) -> RDD:
        bundles = self._bundles
        num_features = len(self.edges)
        num_cores = self.binned.sparkSession.sparkContext.defaultParallelism

        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_group in batched(filter(len, batches), _BATCHES_PER_BLOCK):
                [batch] = (
                    pa.Table.from_batches(batch_group).combine_chunks().to_batches()
                )
                arrays = {
                    "codes": bundles.codes(
                        from_bytes(batch["bins"], np.int8, num_features)
                    ),
                    "labels": batch["label"].to_numpy().astype(np.int8),
                    "drawn": np.packbits(
                        from_lists(batch["drawn"]), axis=1, bitorder="little"
                    ).T,
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

        def deserialize_block(row: Row) -> Block:
            arrays = map(np.frombuffer, row, (np.uint16, np.int8, np.uint8))
            codes, [labels], bitmask = (
                array.reshape(-1, len(row.labels)) for array in arrays
            )
            return codes, labels, bitmask

        max_tasks, min_tasks = (
            math.ceil(self._size / num_rows) for num_rows in _ROWS_PER_TASK
        )
        num_partitions = min(max_tasks, num_cores * math.ceil(min_tasks / num_cores))
        sample_mask = row_subsample_mask(
            self._seed, settings.trees, settings.row_sample
        )
        df = self.binned.withColumn("drawn", sample_mask).coalesce(num_partitions)
        return df.mapInArrow(
            serialize_blocks, "codes binary, labels binary, drawn binary"
        ).rdd.map(deserialize_block)

    def _tree(
        self, blocks: RDD, residuals: "_Residuals", settings: Settings
    ) -> np.ndarray:
        sampler = FeatureSampler(
            self._seed + residuals.tree, len(self.edges), settings.column_sample
        )
        nodes, frontier, histograms = np.zeros(1, BOOSTED_NODE), np.zeros(1, int), {}
        for level in range(max(settings.depth, 1)):
            if level < KEPT_LEVELS:
                histograms = _compute_child_histograms(
                    blocks, residuals, nodes, histograms
                )
                splits = _find_best_splits(
                    self._weights, np.stack([histograms[node] for node in frontier])
                )
            else:
                groups = np.array_split(
                    frontier, math.ceil(len(frontier) / NODES_PER_PASS)
                )
                splits = np.vstack(
                    [self._cuts(blocks, residuals, nodes, group) for group in groups]
                )
            candidates = sampler.take(len(frontier))
            indices = np.arange(len(frontier))
            features = candidates[
                indices,
                np.take_along_axis(splits["gain"], candidates, axis=1).argmax(axis=1),
            ]
            best = splits[indices, features]
            nodes["value"][frontier] = best["mean"]

            should_split = (best["gain"] > 0) & (level < settings.depth)
            parents = frontier[should_split]
            best = best[should_split]
            first_child = len(nodes)
            nodes["feature"][parents], nodes["cut"][parents] = (
                features[should_split],
                best["cut"],
            )
            nodes["gain"][parents] = best["gain"]
            nodes["left"][parents] = first_child + 2 * np.arange(len(parents))
            nodes = np.append(nodes, np.zeros(2 * len(parents), BOOSTED_NODE))
            nodes["value"][first_child:] = best["means"].ravel()

            counts = best["counts"].reshape(-1, 2)
            is_splittable = (
                counts.sum(axis=1) > 1 if residuals.tree else counts.all(axis=1)
            )
            # Reverse the order so that the most recently created node samples its features first.
            if not len(frontier := first_child + np.flatnonzero(is_splittable)[::-1]):
                break
        nodes["value"] *= settings.learning_rate if residuals.tree else 1
        return nodes

    def _cuts(
        self,
        blocks: RDD,
        residuals: "_Residuals",
        nodes: np.ndarray,
        leaf_ids: np.ndarray,
    ) -> np.ndarray:
        """Find the best split per node and feature, in the task that reduces its histogram."""
        bundles, weights = self._bundles, self._weights

        def find_bundle_splits(
            item: tuple[int, np.ndarray],
        ) -> list[tuple[int, np.ndarray]]:
            return [
                (feature, _find_best_splits(weights, hist))
                for feature, hist in bundles.unbundled(*item)
            ]

        partials_rdd = blocks.mapPartitions(
            lambda partition: enumerate(residuals.sums(nodes, leaf_ids, partition))
        )
        totals_rdd = partials_rdd.reduceByKey(
            add, min(blocks.getNumPartitions(), bundles.count)
        )
        feature_splits = totals_rdd.flatMap(find_bundle_splits).collect()
        return np.column_stack(
            [splits for _, splits in sorted(feature_splits, key=itemgetter(0))]
        )


@dataclass(frozen=True)
class _Residuals:
    """Training targets for one ``tree``, from cached margins that exclude the ``latest`` trees."""

    tree: int
    latest: list[np.ndarray]
    bundles: FeatureBundles

    def sums(
        self, nodes: np.ndarray, leaf_ids: np.ndarray, blocks: Iterable[Block]
    ) -> np.ndarray:
        """Build residual histograms indexed by bundle, requested leaf, label and bundle value.

        The real part holds the residual sum and the imaginary part the row count, so one complex
        addition updates both. With few leaves, a joint histogram lets that addition also cover
        both bundles in a code.
        """
        bundles_per_hist = 2 if len(leaf_ids) <= _MOST_PAIRED_NODES else 1
        num_cells = BINS**bundles_per_hist
        histograms = np.zeros(
            (self.bundles.count // bundles_per_hist, len(leaf_ids) * 2 * num_cells),
            complex,
        )
        for codes, group_ids, residuals in self._samples(nodes, leaf_ids, blocks):
            if bundles_per_hist == 1:
                codes = (
                    bundle
                    for pair in codes
                    for bundle in (pair & BINS - 1, pair >> BIN_BITS)
                )
            offsets = group_ids * num_cells
            increments = residuals + 1j
            for hist, column in zip(histograms, codes, strict=True):
                np.add.at(hist, offsets + column, increments)
        if bundles_per_hist == 2:
            joint = histograms.reshape(len(histograms), -1, BINS, BINS)
            histograms = np.stack([joint.sum(axis=2), joint.sum(axis=3)], axis=1)
        return histograms.reshape(-1, len(leaf_ids), 2, BINS)

    def _samples(
        self, nodes: np.ndarray, leaf_ids: np.ndarray, blocks: Iterable[Block]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield codes, (leaf, label) group IDs and residuals for sampled rows in ``leaf_ids``."""
        slot_by_node = node_positions(leaf_ids, len(nodes))
        for codes, labels, bitmask, margins in blocks:
            slots = slot_by_node.take(self.bundles.leaves(nodes, codes))
            is_sampled = (
                bitmask[self.tree // 8] >> self.tree % 8 & 1 == 1
                if bitmask.size
                else True
            )
            if len(indices := np.flatnonzero((slots >= 0) & is_sampled)) < len(slots):
                arrays = codes, labels, margins, slots
                codes, labels, margins, slots = (
                    array.take(indices, axis=-1) for array in arrays
                )
            residuals = 2.0 * labels - 1
            if self.tree:
                margins = sum(self.bundles.values(self.latest, codes), margins)
                residuals = (
                    np.rint(2 * (residuals - np.tanh(margins)) / _GRAIN) * _GRAIN
                )
            yield codes, 2 * slots + labels, residuals


@contextmanager
def _persist_temporarily(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _with_margins(
    bundles: FeatureBundles, trees: list[np.ndarray], block: Block
) -> Block:
    codes, labels, _ = block
    return *block, sum(bundles.values(trees, codes), np.zeros(len(labels)))


def _compute_child_histograms(
    blocks: RDD,
    residuals: _Residuals,
    nodes: np.ndarray,
    parents: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Return the next level's histograms by node, or the root's if ``parents`` is empty."""
    smaller_children, parent_hist_by_sibling = [], {}
    for parent, hist in parents.items():
        feature, split_bin, left, *_ = nodes[parent].item()
        if left:
            counts = hist[feature].imag
            right_is_smaller = int(2 * counts[:, : split_bin + 1].sum() > counts.sum())
            smaller_children.append(left + right_is_smaller)
            parent_hist_by_sibling[left + 1 - right_is_smaller] = hist
    leaf_ids = np.array(smaller_children or [0])
    partials_rdd = blocks.mapPartitions(
        lambda partition: [residuals.sums(nodes, leaf_ids, partition)]
    )
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _MOST_SUMS_AT_ONCE))
    )
    histograms = residuals.bundles.by_feature(
        partials_rdd.treeReduce(add, reduce_depth).swapaxes(0, 1)
    )
    sibling_histograms = {
        node: total - child
        for (node, total), child in zip(parent_hist_by_sibling.items(), histograms)
    }
    return dict(zip(leaf_ids.tolist(), histograms, strict=True)) | sibling_histograms


def _find_best_splits(
    weights: tuple[float, float], histograms: np.ndarray
) -> np.ndarray:
    """Return the first split that maximizes variance reduction in each (label, bin) histogram."""
    cumulative = histograms.reshape(-1, 2, BINS).cumsum(axis=2)
    sides = np.stack([cumulative, cumulative[:, :, -1:] - cumulative], axis=1)
    weighted = weights[0] * sides[:, :, 0] + weights[1] * sides[:, :, 1]
    means = _ratio(weighted.real, weighted.imag)
    totals = weighted[:, 0, -1]
    mean_diffs = np.abs(means[:, 0] - means[:, 1])
    weight_factor = _ratio(weighted.imag.prod(axis=1), totals.imag[:, None])
    gains = np.where(mean_diffs > _SMALLEST_GAP, weight_factor * mean_diffs**2, 0)
    best = np.empty(len(gains), _CUT)
    indices = np.arange(len(gains))
    split_bins = gains.argmax(axis=1)
    best["gain"], best["cut"] = gains[indices, split_bins], split_bins
    best["mean"], best["means"] = (
        _ratio(totals.real, totals.imag),
        means[indices, :, split_bins],
    )
    best["counts"] = sides[indices, :, :, split_bins].imag
    return best.reshape(histograms.shape[:-2])


def _ratio(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.divide(totals, weights, out=np.zeros(totals.shape), where=weights > 0)
