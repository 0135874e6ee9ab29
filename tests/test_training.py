"""Tests for model training, persistence and scoring. See ``test_model_quality`` for quality."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, pmod, when

from rosterlens.jobs import training
from rosterlens.jobs.attrition import publish_attrition_from_model
from rosterlens.learning.families import (
    BAGS,
    BOOSTED,
    FAMILIES,
    FOREST,
    WEIGHTED_LOGISTIC,
    WEIGHTS,
    Settings,
)
from rosterlens.learning.features import with_label
from rosterlens.learning.model import AttritionModel
from rosterlens.learning.preparation import FeaturePreprocessor, Recipe
from rosterlens.learning.sampling import with_folds
from rosterlens.learning.training import ClassTooSmallError, TrainingSet
from rosterlens.plans.models import COMPACT_FAMILIES
from rosterlens.sources.store import NoCommittedVersionError
from rosterlens.sources.tables import read_table
from tests.builders import employee, make_df
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def training_set(staff):
    return TrainingSet.of(with_label(staff))


@pytest.fixture(scope="module")
def saved(spark, staff, tmp_path_factory):
    """Train and save a logistic model, returning its path and the scores from before saving."""
    path = str(tmp_path_factory.mktemp("model"))
    return path, training.train_model(spark, staff, path, WEIGHTED_LOGISTIC)


def select_probabilities(scored_df, column="probability"):
    return scored_df.select("employee_id", col(column).alias("probability"))


def test_logistic_fit_minimises_regularised_loss(training_set, staff):
    inverse_penalty = 0.01
    model = training_set.fit(
        replace(WEIGHTED_LOGISTIC, inverse_penalty=inverse_penalty)
    )
    features_pdf = model.preparation.transform(with_label(staff)).toPandas()
    vectors = np.stack(features_pdf.features)
    labels = features_pdf.label.to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    classifier = model.classifier.fitted
    coefs = classifier.coefficients.toArray()
    errors = 1 / (1 + np.exp(-(vectors @ coefs + classifier.intercept))) - labels
    np.testing.assert_allclose(
        -inverse_penalty * (weights * errors) @ vectors, coefs, atol=0.02
    )


def test_held_out_rows_do_not_leak_into_training(spark, saved, tmp_path):
    _, scored_df = saved
    is_test = col("split") == "test"
    perturbed_df = scored_df.withColumns(
        {
            "base_pay": when(is_test, 1e9).otherwise(col("base_pay")),
            "gender": when(is_test, "tampered").otherwise(col("gender")),
            "manager_id": when(is_test, "M0000002").otherwise(col("manager_id")),
        }
    )
    rescored_df = training.train_model(
        spark, perturbed_df, str(tmp_path), WEIGHTED_LOGISTIC
    )
    assert_same_rows(
        select_probabilities(rescored_df.where(~is_test)),
        select_probabilities(scored_df.where(~is_test)),
    )


@pytest.mark.parametrize(
    "settings",
    [
        Settings(FOREST, BAGS, trees=7, depth=3),
        Settings(BOOSTED, boost_leavers=True, trees=2, depth=2, row_sample=0.7),
    ],
)
def test_tree_model_save_load_round_trip(
    spark, training_set, awkward_dir, tmp_path, settings
):
    model = replace(
        training_set.fit(settings), threshold=0.4, notes={"owner": "people team"}
    )
    model.save(spark, str(tmp_path))
    loaded = AttritionModel.load(spark, str(tmp_path))
    assert loaded.metadata() == model.metadata()
    classifier = loaded.classifier
    num_trees = (
        classifier.trees
        if settings.balancing == BAGS
        else classifier.fitted.getNumTrees
    )
    assert num_trees == settings.trees
    joiners_df = read_table(spark, awkward_dir, "new_joiners")
    assert_same_rows(
        select_probabilities(loaded.score(joiners_df)),
        select_probabilities(model.score(joiners_df)),
    )
    importances = loaded.top_features(spark, limit=1000).toPandas()
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.feature.is_unique
    )


@pytest.mark.parametrize("family", ["random_forest", "balanced_forest"])
def test_forest_uses_family_sample_size_and_reaches_max_depth(training_set, family):
    nodes = training_set.fit(
        replace(FAMILIES[family].defaults, trees=3, depth=9)
    ).classifier.nodes
    rows_per_class = (max if family == "random_forest" else min)(training_set.sizes)
    assert (
        nodes[["stayers", "leavers"]][:3].tolist()
        == [(rows_per_class, rows_per_class)] * 3
    )
    assert (nodes["depth"].max(), (nodes["stayers"] + nodes["leavers"]).min()) == (9, 1)


@pytest.mark.parametrize(
    "family", [name for name in FAMILIES if name.startswith("boosted")]
)
def test_boosted_model_size_is_limited_only_by_tree_count_and_depth(spark, family):
    upper_bounds = {name: high for name, (_, high) in FAMILIES[family].bounds.items()}
    for settings in (
        FAMILIES[family].defaults,
        FAMILIES[family].settings(upper_bounds),
    ):
        learner = settings.estimator(total_weight=1e9, seed=1)
        assert (
            learner.getMinWeightFractionPerNode(),
            learner.getMinInstancesPerNode(),
        ) == (0, 1)
        assert learner.getMaxDepth() == settings.depth


def test_compact_families_do_not_scale_depth():
    for family in COMPACT_FAMILIES:
        assert family.settings().depth == family.defaults.depth
        for depth in family.bounds.get("depth", ()):
            assert family.settings({"depth": depth}).depth == depth


def test_compact_boosted_tree_counts_cover_full_scaled_range():
    for family in COMPACT_FAMILIES:
        if family.defaults.learner == BOOSTED:
            min_trees, max_trees = family.bounds["trees"]
            counts = {
                family.settings({"trees": n}).trees
                for n in range(min_trees, max_trees + 1)
            }
            assert 1 < min(counts) == round(min_trees * family.tree_scale)
            assert max(counts) == round(max_trees * family.tree_scale)
            assert counts == set(range(min(counts), max(counts) + 1))


def with_scan_counter(spark, df):
    """Return an instrumented DataFrame and a function that reports its scan count."""
    row_count = df.count()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@pytest.mark.parametrize(
    "job", [training.train_model, partial(training.train_with_threshold, folds=2)]
)
def test_training_scans_source_once_and_cleans_up_temp_files(
    spark, staff, tmp_path, own_work_folder, job
):
    source_df, get_scan_count = with_scan_counter(spark, staff)
    scored_df = job(
        spark, source_df, str(tmp_path), Settings(FOREST, BAGS, trees=2, depth=1)
    )
    assert get_scan_count() == 1
    assert [path.name for path in own_work_folder.iterdir()] == ["earlier"]
    assert len(select_probabilities(scored_df).collect()) == staff.count()


def test_scan_count_does_not_grow_with_bags_or_folds(spark, staff, training_set):
    def count_scans(action):
        df, get_scan_count = with_scan_counter(spark, with_label(staff))
        action(df)
        return get_scan_count()

    def fit_bags(df):
        bagged = TrainingSet(df, training_set.sizes, training_set.preparation, seed=1)
        bagged.fit(Settings(FOREST, BAGS, trees=8, depth=1))

    def fit_fold_preprocessors(df):
        folds_df = df.withColumn("fold", pmod(F.hash("employee_id"), lit(8)))
        FeaturePreprocessor.fit_each(folds_df, Recipe(), folds=8)

    assert count_scans(fit_bags) <= 3
    assert count_scans(fit_fold_preprocessors) <= 3


def test_loss_curve_matches_balanced_log_loss_by_iteration(training_set, staff):
    settings = Settings(BOOSTED, WEIGHTS, trees=3, depth=2)
    curve = dict(training_set.loss_curve(training_set.fit(settings)).collect())
    p_true = when(col("label") == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    for num_trees in (1, 3):
        scored_df = training_set.fit(replace(settings, trees=num_trees)).score(
            with_label(staff)
        )
        class_losses = scored_df.groupBy("label").agg(avg(-log(p_true))).collect()
        assert curve[num_trees - 1] == pytest.approx(
            sum(loss for _, loss in class_losses) / 2
        )


def test_class_too_small_error_reports_class_counts(spark, tmp_path):
    employees_df = make_df(
        spark, [employee(0, attrition="Yes"), *map(employee, range(1, 11))]
    )
    with pytest.raises(ClassTooSmallError, match=r"1 leaver\(s\) and 8 stayer\(s\)"):
        training.train_model(spark, employees_df, str(tmp_path), WEIGHTED_LOGISTIC)


def test_report_fails_before_writing_when_model_is_missing(spark, staff, tmp_path):
    with pytest.raises(NoCommittedVersionError, match="nowhere"):
        publish_attrition_from_model(
            spark, staff, f"{tmp_path}/nowhere", tmp_path, "2025-11"
        )
    assert list(tmp_path.iterdir()) == []


def test_cross_validated_threshold_is_saved_with_model(spark, staff, tmp_path):
    scored_df = training.train_with_threshold(
        spark, staff, tmp_path, WEIGHTED_LOGISTIC, folds=2
    )
    assert scored_df.select("threshold").distinct().collect() == [
        (AttritionModel.load(spark, tmp_path).threshold,)
    ]
