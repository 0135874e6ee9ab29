"""Compare bundled features with the same features stored unbundled at one byte each."""

import numpy as np
import pytest

from rosterlens.learning import boosted_trees
from rosterlens.learning.boosted_trees import BOOSTED_NODE, BoostedTrees, Walker
from rosterlens.learning.boosting import _Residuals
from rosterlens.learning.bundles import FeatureBundles
from rosterlens.learning.tree_nodes import BINS
from rosterlens.session import create_literal_df

SIZES = [32, 2, 5, 1, 17, 3, 9, *[2] * 30]
EDGES = [list(range(size - 1)) for size in SIZES]
BUNDLES = FeatureBundles(EDGES)
ROWS = np.random.default_rng(1).integers(0, SIZES, (3000, len(SIZES))).astype(np.int8)


def random_tree(splits):
    rng = np.random.default_rng(splits)
    nodes = np.zeros(2 * splits + 1, BOOSTED_NODE)
    internal_ids = np.arange(splits) * 5 // 4
    nodes["left"][internal_ids] = 2 * np.arange(splits) + 1
    nodes["feature"][internal_ids] = features = rng.integers(0, len(SIZES), splits)
    nodes["cut"][internal_ids] = (np.take(SIZES, features) - 1) // 2
    return nodes


@pytest.mark.parametrize("splits", [0, 1, 7, 60, 900])
def test_bundled_and_unbundled_features_reach_same_leaves(splits):
    nodes = random_tree(splits)
    for rows in (ROWS, ROWS[:0]):
        actual = BUNDLES.leaves(nodes, BUNDLES.codes(rows))
        np.testing.assert_array_equal(actual, Walker(nodes).leaves(rows))


@pytest.mark.parametrize("splits", [0, 7, 60])
def test_bundled_histograms_are_lossless_and_under_one_third_the_size(splits):
    nodes = random_tree(splits)
    labels = (np.arange(len(ROWS)) % 3 == 0).astype(np.int8)
    selected_leaves = np.flatnonzero(nodes["left"] == 0)[::2]
    leaves = Walker(nodes).leaves(ROWS)
    expected = np.zeros((len(nodes), len(SIZES), 2, BINS), complex)
    for leaf, label, bins in zip(leaves, labels, ROWS, strict=True):
        expected[leaf, range(len(SIZES)), label, bins] += 2 * label - 1 + 1j

    block = BUNDLES.codes(ROWS), labels, np.zeros(0), np.zeros(len(ROWS))
    histograms = _Residuals(0, [], BUNDLES).sums(nodes, selected_leaves, [block])
    np.testing.assert_array_equal(
        BUNDLES.by_feature(histograms.swapaxes(0, 1)), expected[selected_leaves]
    )
    assert histograms.nbytes < expected[selected_leaves].nbytes / 3


def test_vectorized_losses_match_per_row_traversal(spark, monkeypatch):
    trees = [random_tree(splits) for splits in (3, 0, 7, 90)]
    labels = np.arange(len(ROWS)) % 2
    for nodes in trees:
        nodes["value"] = np.cos(np.arange(len(nodes)))
    margins = np.cumsum([Walker(nodes).values(ROWS) for nodes in trees], axis=0)
    expected = np.average(
        np.logaddexp(0, (2 - 4 * labels) * margins), axis=1, weights=1 + labels
    )
    df = create_literal_df(
        spark, zip(labels.tolist(), map(bytes, ROWS)), "label int, bins binary"
    )
    monkeypatch.delattr(boosted_trees, "Walker")
    assert BoostedTrees(trees, EDGES).losses(df, (1.0, 2.0)) == pytest.approx(
        expected, rel=1e-12
    )
