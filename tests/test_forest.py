"""Tests for the balanced random forest: bootstrap sampling, training and feature contributions."""

from collections import Counter

import numpy as np
import pytest

from rosterlens.learning import branches, forest_growth
from rosterlens.learning.bootstrap import Bootstrap
from rosterlens.learning.families import BAGS, FOREST, WEIGHTED_LOGISTIC, Settings
from rosterlens.learning.features import with_label
from rosterlens.learning.forest_growth import BinnedDataset
from rosterlens.learning.model import EXPLANATION_FEATURES, AttritionModel
from rosterlens.learning.sampling import ClassSizes
from rosterlens.learning.training import TrainingSet
from rosterlens.learning.tree_nodes import sample_features
from rosterlens.session import create_literal_df
from rosterlens.sources.tables import read_table

_RNG = np.random.default_rng(4)
VECTORS = np.column_stack([_RNG.normal(size=(1500, 6)), _RNG.integers(0, 2, (1500, 3))])
LABELS = (VECTORS[:, 0] + VECTORS[:, 6] + _RNG.normal(size=1500) > 1.8).astype(int)
SIZES = ClassSizes(*np.bincount(LABELS).tolist())
TREES, DEPTH, WEIGHTS = 4, 5, (1.0, 2.0)


def make_binned_rows(spark, partitions):
    rows = zip(range(len(LABELS)), LABELS.tolist(), VECTORS.tolist(), strict=True)
    vectors_df = create_literal_df(
        spark, rows, "employee_id bigint, label int, features array<double>"
    )
    balanced_sizes = ClassSizes(SIZES.leavers, SIZES.leavers)
    return BinnedDataset(
        vectors_df.repartition(partitions), SIZES, balanced_sizes, seed=3
    )


def as_tuples(nodes, node_index):
    """Convert a tree to nested tuples that are independent of node numbering."""
    feature, cut, _, left, stayers, leavers, _ = nodes[node_index].item()
    split = (
        (feature, cut, as_tuples(nodes, left), as_tuples(nodes, left + 1))
        if left
        else ()
    )
    return stayers, leavers, *split


def get_decision_path(forest, tree, vector):
    path = [forest.nodes[tree]]
    while (node := path[-1])["left"]:
        goes_right = (
            vector[node["feature"]] > forest.edges[node["feature"]][node["cut"]]
        )
        path.append(forest.nodes[node["left"] + goes_right])
    return [(n["feature"], n["leavers"] / (n["stayers"] + n["leavers"])) for n in path]


def gini(sample):
    stayers, leavers = np.bincount(LABELS[sample], minlength=2) * WEIGHTS
    return stayers * leavers / (stayers + leavers) if len(sample) else 0.0


@pytest.fixture(scope="module")
def rows(spark):
    return make_binned_rows(spark, partitions=3)


@pytest.fixture(scope="module")
def forest(rows):
    return rows.forest(TREES, DEPTH, WEIGHTS)


@pytest.fixture(scope="module")
def bags(rows, forest):
    return sorted(rows.out_of_bag(forest).collect())


def test_bootstrap_samples_are_class_balanced_and_uniform():
    sizes, num_trees = (9000, 1300), 60
    row_ids, tree_ids = Bootstrap(sizes, (1300, 1300), num_trees, 1).draws_of(
        np.arange(sum(sizes))
    )
    assert set(Counter(zip(row_ids >= sizes[0], tree_ids)).values()) == {1300}
    for draw_counts in np.split(np.bincount(row_ids, minlength=sum(sizes)), sizes[:1]):
        assert draw_counts.var() == pytest.approx(draw_counts.mean(), rel=0.1)
    counts_by_tree = [
        np.bincount(row_ids[tree_ids == tree])[: sizes[0]] for tree in range(num_trees)
    ]
    assert np.abs(np.corrcoef(counts_by_tree) - np.eye(num_trees)).max() < 0.06


def test_bootstrap_draws_for_row_subset_match_full_sample():
    bootstrap = Bootstrap((3000, 700), (3000, 700), trees=20, seed=-1)
    subset = np.array([0, 5, 1499, 1500, 2999, 3000, 3699])
    all_draws = zip(*bootstrap.draws_of(np.arange(3700)))
    positions, tree_ids = bootstrap.draws_of(subset)
    assert sorted(zip(subset[positions], tree_ids)) == sorted(
        d for d in all_draws if d[0] in subset
    )


def test_bootstrap_counts_for_tree_subset_match_full_sample():
    bootstrap = Bootstrap((3000, 700), (700, 700), trees=20, seed=5)
    row_ids = np.arange(3700)
    all_counts = bootstrap.copies_of(row_ids, np.arange(20))
    for tree_ids in map(np.array, ([0], [3, 4, 11], [19])):
        np.testing.assert_array_equal(
            bootstrap.copies_of(row_ids, tree_ids), all_counts[tree_ids]
        )


def test_each_tree_selects_best_splits_for_its_bootstrap_sample(forest, bags):
    def assert_best_splits(node_index, sample):
        node = forest.nodes[node_index]
        counts = np.bincount(LABELS[sample], minlength=2) * WEIGHTS
        assert [node["stayers"], node["leavers"]] == counts.tolist()
        masks = {
            (feature, cut): VECTORS[sample, feature] > edge
            for feature in sample_features(
                forest.nodes[[node_index]], VECTORS.shape[1]
            )[0]
            for cut, edge in enumerate(forest.edges[feature])
        }
        impurities = {
            split: gini(sample[mask]) + gini(sample[~mask])
            for split, mask in masks.items()
        }
        if not node["left"]:
            assert node["depth"] == DEPTH or min(impurities.values()) == pytest.approx(
                gini(sample)
            )
            return
        assert impurities[node["feature"], node["cut"]] == pytest.approx(
            min(impurities.values())
        )
        right_mask = masks[node["feature"], node["cut"]]
        assert_best_splits(node["left"], sample[~right_mask])
        assert_best_splits(node["left"] + 1, sample[right_mask])

    for tree in range(TREES):
        assert_best_splits(
            tree,
            np.repeat(range(len(bags)), [row.drawn_by.count(tree) for row in bags]),
        )
    assert forest.importances().argmax() == 0


def test_trees_are_identical_when_sample_exceeds_task_limit(spark, forest, monkeypatch):
    monkeypatch.setattr(forest_growth, "GATHERED_DRAWS", 150)
    monkeypatch.setattr(forest_growth, "COUNTED_NODES", 6)
    distributed_forest = make_binned_rows(spark, partitions=5).forest(
        TREES, DEPTH, WEIGHTS
    )
    for tree in range(TREES):
        assert as_tuples(distributed_forest.nodes, tree) == as_tuples(
            forest.nodes, tree
        )


def test_all_trees_are_trained_in_one_pass(rows, monkeypatch):
    passes, one_pass = [], BinnedDataset._one_pass
    monkeypatch.setattr(
        BinnedDataset, "_one_pass", lambda *args: passes.append(1) or one_pass(*args)
    )
    assert rows.forest(100, 30, WEIGHTS).trees == 100 and len(passes) == 1


def test_oversized_forest_is_not_collected_to_driver(rows, forest, monkeypatch):
    """A forest over the size limit has the same trees, but stores them in a DataFrame."""
    monkeypatch.setattr(forest_growth, "LARGEST_FOREST_BYTES", 1000)
    large_forest = rows.forest(TREES, DEPTH, WEIGHTS)
    assert len(large_forest.nodes) == TREES
    serialized = [
        branch.content
        for row in large_forest.groves.collect()
        for branch in row.branches
    ]
    assert [
        as_tuples(branches.deserialize_branch(content), 0) for content in serialized
    ] == [as_tuples(forest.nodes, tree) for tree in range(TREES)]


def test_overall_in_bag_and_out_of_bag_means_use_correct_trees(forest, bags):
    assert {row.oob_trees for row in bags} == set(range(TREES + 1))
    for row, vector in zip(bags, VECTORS, strict=True):
        scores = {
            tree: get_decision_path(forest, tree, vector)[-1][1]
            for tree in range(TREES)
        }
        groups = scores.keys(), set(row.drawn_by), scores.keys() - row.drawn_by
        means = [
            np.mean([scores[tree] for tree in trees]) if trees else None
            for trees in groups
        ]
        assert (row.drawn_by, row.oob_trees) == (sorted(row.drawn_by), len(groups[2]))
        assert list(row[-3:]) == pytest.approx(means)


def test_loaded_forest_attributes_contributions_to_source_columns(
    spark, awkward_dir, tmp_path
):
    employees_df = with_label(read_table(spark, awkward_dir, "employees"))
    TrainingSet.of(employees_df).fit(Settings(FOREST, BAGS, trees=3, depth=4)).save(
        spark, tmp_path
    )
    model = AttritionModel.load(spark, tmp_path)
    explained_df = model.explain(employees_df)
    assert explained_df.schema["contributions"].metadata["features"] == list(
        EXPLANATION_FEATURES
    )
    vectors = dict(
        model.preparation.transform(employees_df)["employee_id", "features"].collect()
    )
    slots = model.preparation.slot_names()
    for row in explained_df.collect():
        expected = dict.fromkeys(EXPLANATION_FEATURES, 0.0)
        for path in (
            get_decision_path(model.classifier, t, vectors.get(row.employee_id))
            for t in range(3)
        ):
            for (slot, before), (_, after) in zip(path, path[1:]):
                expected[
                    next(filter(slots[slot].startswith, EXPLANATION_FEATURES))
                ] += (after - before) / 3
        assert row.contributions == pytest.approx(list(expected.values()))
        assert row.base_probability + sum(row.contributions) == pytest.approx(
            row.probability
        )
        largest = max(row.contributions)
        assert row.main_reason == (
            EXPLANATION_FEATURES[np.argmax(row.contributions)] if largest > 0 else None
        )
    with pytest.raises(ValueError, match="only a forest"):
        AttritionModel(model.preparation, None, WEIGHTED_LOGISTIC, 1).explain(
            employees_df
        )
