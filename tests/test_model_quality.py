"""Tests for model query outputs and holdout performance on a dataset of 13,000 employees."""

import json

import numpy as np
import pytest

from rosterlens.learning.families import FAMILIES
from rosterlens.learning.model import EXPLANATION_FEATURES
from rosterlens.plans import models, streams
from tests.comparison import run_sql

MIN_AUC = 0.70
MIN_F1 = 0.33


@pytest.fixture(scope="module")
def run(spark, medium_dir, start_early):
    futures = start_early(lambda query: query(spark, medium_dir).toPandas(), "query")
    return lambda query: futures[query,].result()


@pytest.fixture(scope="module")
def employees(medium_dir):
    return run_sql(medium_dir, "FROM employees").to_pandas().set_index("employee_id")


def f1(labels, predictions):
    return 2 * (labels * predictions).sum() / (labels.sum() + predictions.sum())


def auc(labels, scores):
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_holdout_quality(scored, employees, predictions):
    assert sorted(scored.employee_id) == sorted(employees.index)
    assert scored.probability.between(0, 1).all()
    test = scored[scored.split == "test"]
    assert (abs(test.label.value_counts() - scored.label.value_counts() / 5) < 1).all()
    leaver_scores, stayer_scores = (
        test.probability[test.label == label].to_numpy() for label in (1, 0)
    )
    assert (
        np.sign(np.subtract.outer(leaver_scores, stayer_scores)).mean() + 1
    ) / 2 >= MIN_AUC
    assert f1(test.label, predictions[test.index]) >= MIN_F1


@pytest.mark.parametrize(
    "query",
    [
        models.train_logistic,
        models.train_random_forest,
        models.train_boosted_trees,
        models.train_balanced_forest,
    ],
)
def test_classifier_meets_holdout_quality_thresholds(run, employees, query):
    scored = run(query)
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert_holdout_quality(scored, employees, scored.prediction)


@pytest.mark.parametrize("query", [models.saved_model_diagnostics])
def test_saved_model_diagnostics(run, employees, query):
    scored = run(query)
    assert (scored.correct == (scored.attrition == scored.predicted_attrition)).all()
    assert_holdout_quality(scored, employees, scored.predicted_attrition == "Yes")


@pytest.mark.parametrize("query", [models.validated_threshold])
def test_threshold_maximizes_f1_on_validation_folds(run, employees, query):
    scored = run(query)
    train = scored[scored.split == "train"]
    best_step = max(
        range(1, 100), key=lambda step: f1(train.label, train.probability >= step / 100)
    )
    assert set(scored.threshold) == {best_step / 100}
    assert (scored.prediction == (scored.probability >= scored.threshold)).all()
    assert_holdout_quality(scored, employees, scored.prediction)


@pytest.mark.parametrize("query", [models.feature_importance])
def test_engagement_has_highest_feature_importance(run, query):
    ranked = run(query).sort_values("rank")
    assert (
        list(ranked["rank"]) == list(range(1, 31))
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.feature.iloc[0] == "engagement_score"


@pytest.mark.parametrize("query", [models.training_loss_curve])
def test_training_loss_decreases(run, query):
    curve = run(query).sort_values("iteration")
    assert (
        list(curve.iteration) == list(range(75))
        and curve.log_loss.diff().max() <= 0.001
    )
    assert curve.log_loss.iloc[-1] < min(curve.log_loss.iloc[0], 0.65)


@pytest.mark.parametrize(
    "query, column",
    [
        (models.score_new_joiners, "leave_probability"),
        (streams.stream_score_joiners, "probability"),
    ],
)
def test_disengaged_joiners_are_at_higher_risk(run, query, column):
    joiners = run(query)
    risk = joiners[column]
    engagement = joiners.engagement_score
    assert (
        joiners.employee_id.nunique() == len(joiners) == 800
        and risk.between(0, 1).all()
    )
    assert (
        risk[engagement.between(1, 2.5)].mean() >= risk[engagement >= 4].mean() + 0.05
    )


@pytest.mark.parametrize("query", [models.attrition_report_from_model])
def test_attrition_report_lists_disengaged_active_employees(run, employees, query):
    report = run(query).sort_values("rank")
    active_employees = employees[employees.attrition == "No"]
    assert (
        report.employee_id.is_unique
        and report.employee_id.isin(active_employees.index).all()
    )
    for department, headcount in active_employees.department.value_counts().items():
        entries = report[report.department == department]
        assert list(entries["rank"]) == list(range(1, min(headcount, 10) + 1))
        assert entries.attrition_probability.is_monotonic_decreasing
    assert report.engagement_score.mean() <= employees.engagement_score.mean() - 0.3


@pytest.mark.parametrize("query", [models.cross_validate_f1])
def test_cross_validation_evaluates_each_employee_once(run, employees, query):
    folds = run(query)
    num_leavers = (employees.attrition == "Yes").sum()
    assert set(folds.total_leavers) == {num_leavers}
    assert set(folds.total_stayers) == {len(employees) - num_leavers}
    assert list(folds.fold) == list(range(5)) and np.ptp(folds.tp + folds.fn) <= 1
    assert (
        folds.mean_f1[0] == pytest.approx(folds.f1.mean())
        and folds.mean_f1[0] >= MIN_F1
    )


@pytest.mark.parametrize("query", [models.baseline_leaderboard])
def test_leaderboard_ranks_all_model_families(run, query):
    leaderboard = run(query).sort_values("rank")
    assert list(leaderboard.sort_values("family_no").family) == list(FAMILIES)
    np.testing.assert_allclose(leaderboard.cv_f1, leaderboard.fold_f1.map(np.mean))
    assert (
        leaderboard.cv_f1.is_monotonic_decreasing and leaderboard.cv_f1.max() >= MIN_F1
    )


@pytest.mark.parametrize("query", [models.swarm_tune_forest])
def test_forest_tuning_records_every_trial(run, query):
    trials = run(query)
    assert list(zip(trials.round_no, trials.candidate)) == [
        divmod(n, 3) for n in range(9)
    ]
    assert trials.trees.between(50, 300).all() and trials.depth.between(2, 30).all()
    assert list(trials.best_f1) == list(
        trials.groupby("round_no").cv_f1.max().cummax().repeat(3)
    )
    assert list(trials.index[trials.is_best]) == [trials.cv_f1.idxmax()]
    assert trials.cv_f1.max() >= MIN_F1


@pytest.mark.parametrize("query", [models.swarm_tune_boosted_trees])
def test_boosted_tree_tuning_reports_best_trial_per_family(run, query):
    searches = run(query)
    assert list(searches.family) == ["boosted_fast", "boosted_medium", "boosted_slow"]
    for search in searches.itertuples():
        min_trees, max_trees = FAMILIES[search.family].bounds["trees"]
        assert (
            min_trees * search.tree_scale
            <= search.trees
            <= max_trees * search.tree_scale
        )
        assert (
            list(search.history) == sorted(search.history)
            and search.history[-1] == search.cv_f1
        )
    assert searches.cv_f1.max() >= MIN_F1


@pytest.mark.parametrize("query", [models.attrition_model_training])
def test_best_tuned_family_is_selected_and_evaluated_on_holdout(run, query):
    families = run(query).sort_values("family_no")
    assert list(families.family) == list(FAMILIES)
    np.testing.assert_allclose(families.gain, families.tuned_f1 - families.baseline_f1)
    [selected] = families[families.chosen].itertuples()
    assert (
        selected.Index == families.tuned_f1.idxmax()
        and families.holdout_auc.count() == 1
    )
    assert (
        json.loads(selected.best_params).keys()
        == FAMILIES[selected.family].bounds.keys()
    )
    assert selected.holdout_auc >= MIN_AUC and selected.holdout_f1 >= MIN_F1


@pytest.mark.parametrize("query", [models.employee_risk_cards])
def test_risk_cards_rank_actual_leavers_higher(run, employees, query):
    cards = run(query).set_index("employee_id").loc[employees.index]
    assert cards.full_name.equals(employees.full_name)
    is_leaver = cards.attrition == "Yes"
    ranks = cards.leave_probability.rank()
    assert (ranks[is_leaver].mean() - (is_leaver.sum() + 1) / 2) / (
        ~is_leaver
    ).sum() >= MIN_AUC


@pytest.mark.parametrize("query", [models.attrition_model_refresh])
def test_refresh_evaluates_current_and_candidate_models_on_holdout(run, query):
    scored = run(query)
    test = scored[scored.split == "test"]
    assert len(test) / len(scored) == pytest.approx(0.2, abs=0.015)
    for model_name in ("current", "candidate"):
        [reported_f1] = set(scored[f"{model_name}_f1"])
        assert reported_f1 == pytest.approx(
            f1(test.label, test[f"{model_name}_probability"] > 0.5)
        )
        assert reported_f1 >= MIN_F1


@pytest.mark.parametrize("query", [models.feature_recipe_selection])
def test_best_of_four_feature_recipes_is_selected(run, employees, query):
    recipes = run(query).set_index(["fill", "formulas"])
    assert len(recipes) == 4 and recipes.cv_f1.min() >= MIN_F1
    assert list(recipes.cv_f1[recipes.chosen]) == [recipes.cv_f1.max()]
    for strategy, fill_value in {"zero": 0, "median": employees.age.median()}.items():
        means = recipes.fitted_means[strategy, "serving"]
        assert len(means) == 20 and means[0] == pytest.approx(
            employees.age.fillna(fill_value).mean()
        )


@pytest.mark.parametrize("query", [models.full_budget_tuning])
def test_full_budget_tuning_scores_every_trial(run, query):
    trials = run(query)
    assert list(zip(trials.round_no, trials.candidate)) == [
        divmod(n, 20) for n in range(1020)
    ]
    assert dict(trials.role.value_counts()) == {
        "start": 20,
        "forager": 700,
        "vigilant": 300,
    }
    assert trials.inverse_strength.between(1e-6, 10).all() and set(
        trials.fold_f1.map(len)
    ) == {5}
    np.testing.assert_allclose(trials.cv_f1, trials.fold_f1.map(np.mean))
    assert (
        trials.groupby("inverse_strength").cv_f1.nunique().max()
        == 1
        < trials.cv_f1.nunique()
    )
    assert list(trials.best_f1) == list(
        trials.groupby("round_no").cv_f1.max().cummax().repeat(20)
    )
    [best] = trials[trials.is_best].itertuples()
    assert best.Index == trials.cv_f1.idxmax() and trials.holdout_f1.count() == 1
    assert min(best.cv_f1, best.holdout_f1) >= MIN_F1


@pytest.mark.parametrize("query", [models.full_forest_tuning])
def test_full_forest_tuning_scores_every_trial(run, query):
    trials = run(query)
    assert list(zip(trials.round_no, trials.candidate)) == [
        divmod(n, 20) for n in range(1020)
    ]
    assert trials.trees.between(50, 300).all() and trials.depth.between(2, 30).all()
    assert set(trials.fold_f1.map(len)) == {5}
    assert (
        trials.groupby(["trees", "depth"]).cv_f1.nunique().max()
        == 1
        < trials.cv_f1.nunique()
    )
    [best] = trials[trials.is_best].itertuples()
    assert (
        best.Index == trials.cv_f1.idxmax()
        and min(best.cv_f1, best.holdout_f1) >= MIN_F1
    )


@pytest.mark.parametrize("query", [models.forest_size_comparison])
def test_smaller_forest_scores_within_one_standard_error_of_best(run, query):
    sizes = run(query)
    assert len(set(zip(sizes.trees, sizes.depth))) == len(sizes) == 300 * 30
    [best], [smaller] = (
        sizes[sizes[flag]].itertuples() for flag in ("is_best", "is_enough")
    )
    assert (
        best.cv_f1 == sizes.cv_f1.max()
        and smaller.trees * smaller.depth < best.trees * best.depth
    )
    assert smaller.cv_f1 >= max(best.cv_f1 - best.standard_error, MIN_F1)


@pytest.mark.parametrize("query", [models.out_of_bag_risk])
def test_out_of_bag_scores_meet_thresholds_without_in_sample_bias(
    run, employees, query
):
    risks = run(query)
    assert sorted(risks.employee_id) == sorted(employees.index)
    draw_counts = risks.explode("drawn_by").groupby(["drawn_by", "label"]).size()
    assert len(draw_counts) == 200 and set(draw_counts) == {risks.label.sum()}
    in_sample_auc = auc(risks.label, risks.probability)
    assert MIN_AUC <= auc(risks.label, risks.oob_probability) < in_sample_auc
    assert f1(risks.label, risks.oob_probability > 0.5) >= MIN_F1


@pytest.mark.parametrize("query", [models.employee_risk_reasons])
def test_low_engagement_is_top_risk_contributor(run, employees, query):
    reasons = run(query)
    contributions = np.stack(reasons.contributions)
    assert contributions.shape == (len(employees), 29)
    total = reasons.base_probability + contributions.sum(axis=1)
    np.testing.assert_allclose(total, reasons.probability, rtol=0, atol=1e-9)
    top_index = np.abs(contributions).mean(axis=0).argmax()
    assert EXPLANATION_FEATURES[top_index] == "engagement_score"
    assert (
        reasons.assign(credit=contributions[:, top_index]).credit.corr(
            reasons.engagement_score
        )
        < 0
    )
    assert auc(reasons.label, reasons.probability) >= MIN_AUC
