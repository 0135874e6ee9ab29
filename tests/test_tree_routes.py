"""Tests for batched tree traversal and histograms against row-by-row reference implementations."""

import numpy as np
import pytest

from rosterlens.functions.matrices import to_lists
from rosterlens.learning import tree_nodes
from rosterlens.learning.forest import binned
from rosterlens.learning.tree_nodes import BINS, NODE, RoutingTable


@pytest.fixture
def sample(monkeypatch):
    monkeypatch.setattr(tree_nodes, "_ROWS_IN_CACHE", 70)
    rng = np.random.default_rng(8)
    return rng.integers(0, BINS, (600, 9), np.int8), rng.integers(0, 2, 600, np.int8)


def test_routing_table_finds_leaves_for_repeated_rows_from_any_node(sample):
    (bins, labels), root = sample, np.zeros(1, NODE)
    root["stayers"], root["leavers"] = np.bincount(labels)
    nodes = tree_nodes.grow_subtree(root, bins, labels, np.ones(2), depth=30)

    def find_leaf(row, node_idx):
        while left := nodes["left"][node_idx]:
            node_idx = left + (
                bins[row, nodes["feature"][node_idx]] > nodes["cut"][node_idx]
            )
        return node_idx

    starts = np.append(np.zeros(len(bins), int), np.arange(len(nodes)))
    rows = np.arange(len(starts)) % len(bins)
    routing_table = RoutingTable(nodes)
    assert routing_table.leaves(bins, rows, starts).tolist() == list(
        map(find_leaf, rows, starts)
    )
    assert routing_table.leaves(bins, rows[:0], starts[:0]).tolist() == []


def test_histograms_count_every_occurrence_of_a_sampled_row(sample):
    (bins, labels), rng = sample, np.random.default_rng(9)
    rows = rng.integers(0, len(bins), 1000)
    slots = rng.integers(0, 5, 1000)
    features = rng.integers(0, 9, (6, 3))
    expected = np.zeros((6, 3, BINS, 2), int)
    for row, slot in zip(rows, slots, strict=True):
        expected[slot, range(3), bins[row, features[slot]], labels[row]] += 1
    np.testing.assert_array_equal(
        tree_nodes.histograms(bins, labels, rows, slots, features), expected
    )


@pytest.mark.parametrize("most", [1, 4, 300])
def test_frequency_weights_grow_same_tree_as_duplicated_rows(sample, most):
    (bins, labels), root, weights = sample, np.zeros(1, NODE), np.array([1.0, 2.5])
    frequencies = np.random.default_rng(most).integers(1, most + 1, len(bins))
    root["stayers"], root["leavers"] = np.bincount(labels, frequencies) * weights
    repeated = bins.repeat(frequencies, axis=0), labels.repeat(frequencies)
    actual = tree_nodes.grow_subtree(root, bins, labels, weights, 30, frequencies)
    assert (
        actual.tolist()
        == tree_nodes.grow_subtree(root, *repeated, weights, 30).tolist()
    )


@pytest.mark.parametrize("width, tried", [(1, 1), (2, 2), (76, 9)])
def test_sample_features_selects_smallest_draws_without_argsort(
    width, tried, monkeypatch
):
    nodes = np.zeros(500, NODE)
    nodes["key"] = np.random.default_rng(3).integers(
        2**64, size=len(nodes), dtype=np.uint64
    )
    expected = np.argsort(tree_nodes._draws(nodes["key"], 2 + width)[:, 2:])[:, :tried]
    monkeypatch.delattr(np, "argsort")
    assert tree_nodes.sample_features(nodes, width).tolist() == expected.tolist()


def test_binning_matches_searchsorted_without_calling_it(monkeypatch):
    edges = [[], [0.5], [-1.0, 0.0, 0.25], np.linspace(-2, 1, BINS - 1).tolist()]
    values = [-np.inf, -2, -1, -0.0, 0.1, 0.25, 0.5, 1, 7, np.inf, np.nan]
    vectors = np.random.default_rng(4).choice(values, (6000, len(edges)))
    expected = np.column_stack(list(map(np.searchsorted, edges, vectors.T)))
    monkeypatch.delattr(np, "searchsorted")
    assert binned(to_lists(vectors), edges).tolist() == expected.tolist()
