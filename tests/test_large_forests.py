"""Tests comparing DataFrame-backed forests with their in-memory equivalents."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, explode, lit

from rosterlens.jobs import training
from rosterlens.learning import branches, forest_growth, tree_nodes
from rosterlens.learning.families import BAGS, FAMILIES, FOREST, Settings
from rosterlens.learning.features import with_label
from rosterlens.learning.model import AttritionModel
from rosterlens.learning.training import TrainingSet

SETTINGS = Settings(FOREST, BAGS, trees=4, depth=30)


@contextmanager
def little_room():
    """Lower size limits to force distributed splits and multiple batches, branch groups and blocks."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest_growth, "LARGEST_FOREST_BYTES", 1000)
        patch.setattr(forest_growth, "GATHERED_DRAWS", 300)
        patch.setattr(forest_growth, "DRAWS_PER_CORE", 120)
        patch.setattr(branches, "GROVE_BRANCHES", 3)
        patch.setattr(branches, "BLOCK_ROWS", 150)
        yield


@pytest.fixture(scope="module")
def training_set(staff):
    return TrainingSet.of(with_label(staff))


@pytest.fixture(scope="module")
def small(training_set):
    return training_set.fit(SETTINGS)


@pytest.fixture(scope="module")
def large(training_set, small):
    with little_room():
        model = training_set.fit(SETTINGS)
    assert (
        SETTINGS.trees < len(model.classifier.nodes) < len(small.classifier.nodes) / 10
    )
    return model


def test_reloaded_large_forest_explanations_match_in_memory(
    spark, staff, small, large, tmp_path
):
    large.save(spark, tmp_path)
    loaded = AttritionModel.load(spark, tmp_path)
    assert len(loaded.classifier.nodes) == len(large.classifier.nodes)
    with little_room():
        actual_df, expected_df = (
            model.explain(staff).orderBy("employee_id") for model in (loaded, small)
        )
    columns = [
        "employee_id",
        "probability",
        "base_probability",
        "contributions",
        "main_reason",
    ]
    assert actual_df.columns == expected_df.columns
    assert actual_df[columns].collect() == expected_df[columns].collect()


def test_large_forest_out_of_bag_scores_match_in_memory(training_set, small, large):
    with little_room():
        actual, expected = (
            sorted(training_set.out_of_bag(model).collect()) for model in (large, small)
        )
    assert len(actual) == sum(training_set.sizes) and actual == expected


def test_feature_importances_include_dataframe_backed_branches(small, large):
    expected = small.classifier.importances()
    assert large.classifier.importances() == pytest.approx(expected, rel=1e-12)


def test_large_forest_scores_duplicates_null_keys_and_empty_input(staff, small, large):
    vectors_df = small.preparation.transform(staff)[
        "employee_id", "features"
    ].checkpoint()
    keys = explode(array("employee_id", "employee_id", lit(None)))
    input_df = vectors_df.withColumn("employee_id", keys)
    actual, expected = (
        model.score_vectors(input_df).collect() for model in (large, small)
    )
    assert len(actual) == 3 * staff.count() and sorted(actual, key=str) == sorted(
        expected, key=str
    )
    assert large.score_vectors(input_df.limit(0)).collect() == []


def test_large_oversampled_forest_is_dataframe_backed(training_set):
    settings = Settings(FOREST, trees=2, depth=30)
    expected = training_set.classifier(settings).importances()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest_growth, "LARGEST_FOREST_BYTES", 1000)
        forest = training_set.classifier(settings)
    assert len(forest.nodes) == 2 and forest.importances() == pytest.approx(
        expected, rel=1e-12
    )


def test_compare_forest_sizes_supports_oversized_forests(
    spark, staff, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest_growth, "LARGEST_FOREST_BYTES", 100)
    family = FAMILIES["balanced_forest"].scaled(0.01)
    results = training.compare_forest_sizes(
        spark, staff, tmp_path, family, folds=2
    ).collect()
    assert len(results) == 3 * 30 and all(len(row.fold_f1) == 2 for row in results)


def test_small_nodes_are_counted_without_dense_histograms(monkeypatch):
    rng = np.random.default_rng(6)
    bins = rng.integers(0, tree_nodes.BINS, (900, 9), np.int8)
    labels = rng.integers(0, 2, 900)
    sample = (
        bins,
        labels,
        np.arange(900),
        np.arange(900) // 3,
        rng.integers(0, 9, (300, 3)),
    )
    expected = tree_nodes.filled(tree_nodes.histograms(*sample))
    monkeypatch.delattr(tree_nodes, "histograms")
    np.testing.assert_array_equal(tree_nodes._count_nonempty_cells(*sample), expected)


def test_shallow_trees_on_large_samples_do_not_shuffle_rows(training_set):
    settings = Settings(FOREST, BAGS, trees=3, depth=4)
    dataset_cls = forest_growth.BinnedDataset
    expected = training_set.classifier(settings).importances()
    patcher = mock.patch.object(
        dataset_cls, "_one_pass", autospec=True, side_effect=dataset_cls._one_pass
    )
    with little_room(), patcher as one_pass_spy:
        assert training_set.classifier(settings).importances() == pytest.approx(
            expected, rel=1e-12
        )
    assert [call.args[3] for call in one_pass_spy.call_args_list] == [
        False
    ] * settings.depth
