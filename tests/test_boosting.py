"""Compare block-based gradient boosting on binned rows with MLlib on the same data."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, sin, when, xxhash64

from rosterlens.learning import boosting, training
from rosterlens.learning.boosted_trees import BoostedTrees
from rosterlens.learning.families import BOOSTED, WEIGHTS, Settings
from rosterlens.learning.features import with_label
from rosterlens.learning.model import AttritionModel
from rosterlens.learning.sampling import class_sizes
from rosterlens.session import checkpoint

BASE_SETTINGS = Settings(BOOSTED, WEIGHTS, trees=3, depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def rows(spark):
    """Build enough rows for two partitions and sampling; one feature is constant and one binary."""
    continuous = [sin(col("id") * (1.1 + i**0.5)) for i in range(5)]
    indicator = (col("id") % 7 < 2).cast("double")
    noise = xxhash64("id") / 2.0**61
    label = (
        continuous[0] + continuous[1] * continuous[2] + indicator + noise > 1.5
    ).cast("int")
    features = array(*continuous, indicator, lit(0.0))
    columns = {"employee_id": col("id"), "label": label, "features": features}
    return checkpoint(
        spark.range(52_000, numPartitions=3).withColumns(columns).drop("id")
    )


@pytest.fixture(scope="module")
def vectors(rows):
    return training.LabelledFeatures(rows, class_sizes(rows), seed=7)


def predict_probabilities(classifier, rows):
    scored_df = classifier.scored(rows)["employee_id", "probability"]
    return scored_df.toArrow().sort_by("employee_id")["probability"].to_numpy()


@pytest.mark.parametrize(
    "settings",
    [
        BASE_SETTINGS,
        replace(BASE_SETTINGS, depth=0, leaver_weight=2.0),
        replace(BASE_SETTINGS, trees=9, depth=2, row_sample=0.7, boost_leavers=True),
        replace(BASE_SETTINGS, depth=4, row_sample=0.8, column_sample=0.5),
    ],
)
def test_block_boosting_matches_mllib(rows, vectors, settings, monkeypatch):
    expected = vectors.classifier(settings)
    monkeypatch.setattr(training, "MOST_ROWS_BOOSTED_SINGLY", 0)
    monkeypatch.setattr(boosting, "KEPT_LEVELS", 3)
    monkeypatch.setattr(boosting, "NODES_PER_PASS", 5)
    monkeypatch.setattr(boosting, "_MOST_PAIRED_NODES", 2)
    actual = vectors.classifier(settings)
    assert (
        isinstance(actual, BoostedTrees)
        and len(actual.trees) == expected.fitted.getNumTrees
    )
    np.testing.assert_allclose(
        *(predict_probabilities(model, rows) for model in (actual, expected)), atol=1e-6
    )
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-6)


def test_bins_vectors_without_reordering_despite_duplicate_or_null_ids(
    rows, monkeypatch
):
    key = col("employee_id")
    duplicate_ids_df = rows.withColumn("employee_id", when(key % 50 > 0, key % 20_011))
    vectors = training.LabelledFeatures(duplicate_ids_df, class_sizes(rows), seed=7)
    expected = vectors.classifier(BASE_SETTINGS)
    monkeypatch.setattr(training, "MOST_ROWS_BOOSTED_SINGLY", 0)
    with mock.patch.object(vectors, "_in_order", side_effect=AssertionError):
        actual = vectors.classifier(BASE_SETTINGS)
    np.testing.assert_allclose(
        *(predict_probabilities(model, rows) for model in (actual, expected)), atol=1e-6
    )


@pytest.fixture(scope="module")
def training_set(staff):
    return training.TrainingSet.of(with_label(staff))


def test_block_boosting_loss_curve_matches_mllib(training_set, monkeypatch):
    settings = Settings(
        BOOSTED, trees=8, depth=3, learning_rate=0.05, leaver_weight=2.0
    )
    expected = dict(training_set.loss_curve(training_set.fit(settings)).collect())
    monkeypatch.setattr(training, "MOST_ROWS_BOOSTED_SINGLY", 0)
    model = training_set.fit(settings)
    for variant in (model, replace(model, preparation=replace(model.preparation))):
        assert dict(training_set.loss_curve(variant).collect()) == pytest.approx(
            expected, abs=1e-6
        )


def test_block_model_scores_match_after_reload(
    spark, staff, training_set, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "MOST_ROWS_BOOSTED_SINGLY", 0)
    model = training_set.fit(replace(BASE_SETTINGS, column_sample=0.5))
    model.save(spark, tmp_path)
    loaded = AttritionModel.load(spark, tmp_path)
    actual_df, expected_df = (
        m.score(staff)["employee_id", "probability"] for m in (loaded, model)
    )
    assert (
        isinstance(loaded.classifier, BoostedTrees)
        and actual_df.count() == staff.count()
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert loaded.top_features(spark).collect() == model.top_features(spark).collect()
    assert loaded.score(staff.limit(0)).collect() == []
