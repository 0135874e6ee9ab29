"""Queries that train, tune and apply attrition models.

These queries use the full dataset. Boosting runs one Spark job per level of each tree, so to keep
runtimes short, boosted models use fewer trees and searches that include them use a small budget.
The CLI runs the same jobs at full size.
"""

from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.analytics.updates import apply_updates
from rosterlens.functions.bands import DEFAULT_THRESHOLD
from rosterlens.jobs import refresh, scoring, training
from rosterlens.jobs.attrition import publish_attrition_from_model, risk_list_rows
from rosterlens.learning.families import (
    BOOSTED,
    FAMILIES,
    FOREST,
    LOGISTIC,
    WEIGHTED_LOGISTIC,
    Settings,
)
from rosterlens.learning.features import with_label
from rosterlens.learning.model import read_model_report
from rosterlens.learning.preparation import Recipe
from rosterlens.learning.sampling import with_split
from rosterlens.learning.training import TrainingSet
from rosterlens.learning.tuning import Budget
from rosterlens.learning.validation import CrossValidation
from rosterlens.plans.periods import REPORT_MONTH
from rosterlens.session import create_literal_df, new_work_dir
from rosterlens.sources.tables import read_table

# Deeper trees overfit the synthetic samples, which lowers recall on real leavers.
RANDOM_FOREST = replace(FAMILIES["random_forest"].defaults, trees=30, depth=8)
BALANCED_FOREST = FAMILIES["balanced_forest"].defaults
BOOSTED_TREES = Settings(
    BOOSTED, trees=20, depth=4, learning_rate=0.1, column_sample=0.5
)
LOW_LEARNING_RATE_BOOSTING = Settings(BOOSTED, trees=75, depth=3, learning_rate=0.0174)

FOREST_SEARCH = Budget(candidates=3, rounds=2, folds=2)
SHORT_SEARCH = Budget(candidates=2, rounds=1, folds=2)

# Tree count multiplier per learner, used for comparison and tuning. Depths are never scaled.
TREE_SCALES = {BOOSTED: 0.03, FOREST: 1.0, LOGISTIC: 1.0}
COMPACT_FAMILIES = tuple(
    family.scaled(TREE_SCALES[family.defaults.learner]) for family in FAMILIES.values()
)


def _train(
    spark: SparkSession, data_dir: str, settings: Settings, **options: Recipe | bool
) -> tuple[str, DataFrame]:
    path = new_work_dir(spark, "model")
    employees = read_table(spark, data_dir, "employees")
    return path, training.train_model(spark, employees, path, settings, **options)


def _train_and_predict(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    _, scored = _train(spark, data_dir, settings)
    prediction = (
        (col("probability") > DEFAULT_THRESHOLD).cast("int").alias("prediction")
    )
    return scored.select("employee_id", "label", "split", "probability", prediction)


def save_model_of_all_employees(spark: SparkSession, data_dir: str) -> str:
    """Fit and save a class-weighted logistic model with no holdout set, and return its path."""
    path = new_work_dir(spark, "model")
    with training.labelled_copy(
        spark, read_table(spark, data_dir, "employees")
    ) as labelled:
        TrainingSet.of(labelled).fit(WEIGHTED_LOGISTIC).save(spark, path)
    return path


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularised logistic model on oversampled data and score all employees."""
    return _train_and_predict(spark, data_dir, FAMILIES["logistic"].defaults)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on oversampled data and score all employees."""
    return _train_and_predict(spark, data_dir, RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on oversampled data and score all employees."""
    return _train_and_predict(spark, data_dir, BOOSTED_TREES)


def train_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with a separate class-balanced sample per tree and score all employees."""
    return _train_and_predict(spark, data_dir, BALANCED_FOREST)


def out_of_bag_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a balanced forest on all employees and return their out-of-bag risk scores."""
    employees = read_table(spark, data_dir, "employees")
    return training.train_out_of_bag(spark, employees, new_work_dir(spark, "model"))


def employee_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each employee's risk score from a saved forest."""
    path, _ = _train(spark, data_dir, BALANCED_FOREST)
    explanations = scoring.explain_people(
        spark, read_table(spark, data_dir, "employees"), path
    )
    return with_label(explanations).select(
        "employee_id",
        "label",
        "engagement_score",
        "probability",
        "base_probability",
        "contributions",
        "main_reason",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced forest's top 30 features by importance."""
    path, _ = _train(spark, data_dir, BALANCED_FOREST)
    return read_model_report(spark, path, "top_features")


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss after each boosting iteration, to check convergence."""
    path, _ = _train(spark, data_dir, LOW_LEARNING_RATE_BOOSTING, loss_curve=True)
    return read_model_report(spark, path, "loss_curve")


def score_new_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new joiners with a saved model, handling unseen categories and missing values."""
    path = save_model_of_all_employees(spark, data_dir)
    return scoring.score_people(
        spark, read_table(spark, data_dir, "new_joiners"), path
    ).select(
        "employee_id",
        "engagement_score",
        "leave_probability",
        "stay_probability",
        "prediction",
    )


def employee_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's profile, ratio features, saved-model prediction and actual outcome."""
    path, _ = _train(
        spark, data_dir, WEIGHTED_LOGISTIC, recipe=Recipe(formulas="serving")
    )
    return scoring.score_people(
        spark, read_table(spark, data_dir, "employees"), path
    ).select(
        "employee_id",
        "full_name",
        "age",
        "gender",
        "department",
        "job_role",
        "years_at_company",
        "years_in_current_role",
        "base_pay",
        "engagement_score",
        "performance_rating",
        "tenure_ratio",
        "pay_per_experience",
        "overwork_index",
        "attrition",
        col("prediction").alias("predicted_attrition"),
        "leave_probability",
        "stay_probability",
    )


def attrition_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corrected employee records with the saved, retrained and selected models."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "model")
    refresh.train_first_model(spark, employees, path)
    corrected = apply_updates(
        employees, read_table(spark, data_dir, "employee_updates")
    )
    return refresh.refresh_model(spark, corrected, path)


def feature_recipe_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both imputation strategies and ratio formula sets by cross-validated leaver F1."""
    employees = read_table(spark, data_dir, "employees")
    return training.select_recipe(spark, employees, new_work_dir(spark, "model"))


def saved_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a saved model's predictions and diagnostics, and return the per-employee results."""
    path, _ = _train(spark, data_dir, WEIGHTED_LOGISTIC)
    employees = read_table(spark, data_dir, "employees")
    predictions = scoring.diagnose_model(
        spark, employees, path, new_work_dir(spark, "diagnostics")
    )
    return with_split(predictions).select(
        "employee_id",
        "attrition",
        "label",
        "split",
        "probability",
        "predicted_attrition",
        "risk_level",
        "correct",
    )


def attrition_report_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the attrition report from a saved model's scores and read back its risk lists."""
    model_path, _ = _train(spark, data_dir, WEIGHTED_LOGISTIC)
    employees = read_table(spark, data_dir, "employees")
    report_path = new_work_dir(spark, "attrition")
    store = publish_attrition_from_model(
        spark, employees, model_path, report_path, REPORT_MONTH
    )
    return risk_list_rows(store.read()).select(
        "report_date",
        "department",
        "rank",
        "employee_id",
        "full_name",
        "engagement_score",
        "attrition_probability",
    )


def validated_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's prediction using a decision threshold tuned on validation folds."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "model")
    return training.train_with_threshold(spark, employees, path, WEIGHTED_LOGISTIC)


def cross_validate_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oversampled logistic model's confusion matrix and leaver F1 for all five folds."""
    employees = read_table(spark, data_dir, "employees")
    with training.labelled_copy(spark, employees) as labelled, CrossValidation(
        labelled
    ) as cv:
        folds = cv.results(FAMILIES["logistic"].defaults)
    summary_metrics = (
        fmean(fold.f1 for fold in folds),
        sum(fold.tp + fold.fn for fold in folds),
        sum(fold.fp + fold.tn for fold in folds),
    )
    return create_literal_df(
        spark,
        [(*fold, *summary_metrics) for fold in folds],
        "fold int, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, mean_f1 double, "
        "total_leavers bigint, total_stayers bigint",
    )


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six model families at their default settings by cross-validated leaver F1."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "leaderboard")
    num_folds = SHORT_SEARCH.folds
    ranked = training.compare_baselines(
        spark, employees, path, COMPACT_FAMILIES, folds=num_folds
    )
    return ranked.drop("settings")


def swarm_tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the balanced forest's tree count and depth by swarm search, and return all trials."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "trials")
    families = [FAMILIES["balanced_forest"]]
    [search] = training.tune_families(
        spark, employees, path, families, budget=FOREST_SEARCH
    )
    history = search.history()
    trials = [
        (
            trial.round_no,
            trial.candidate,
            trial.position["trees"],
            trial.position["depth"],
            search.family.tree_scale,
            trial.cv_f1,
            history[trial.round_no],
            trial is search.best,
        )
        for trial in search.trials
    ]
    return create_literal_df(
        spark,
        trials,
        "round_no int, candidate int, trees double, depth double, size_scale double, cv_f1 double, "
        "best_f1 double, is_best boolean",
    )


def swarm_tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each boosted family by swarm search; return its best hyperparameters and F1 history."""
    employees = read_table(spark, data_dir, "employees")
    families = [
        family for family in COMPACT_FAMILIES if family.defaults.learner == BOOSTED
    ]
    path = new_work_dir(spark, "trials")
    results = []
    for search in training.tune_families(
        spark, employees, path, families, budget=SHORT_SEARCH
    ):
        best = search.best_settings
        params = (
            best.trees,
            best.depth,
            best.learning_rate,
            best.row_sample,
            best.column_sample,
        )
        metrics = (search.best.cv_f1, search.history())
        results.append(
            (search.family.name, *params, search.family.tree_scale, *metrics)
        )
    return create_literal_df(
        spark,
        results,
        "family string, trees int, depth int, learning_rate double, row_sample double, "
        "column_sample double, tree_scale double, cv_f1 double, history array<double>",
    )


def attrition_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and tune all six model families, then refit, save and evaluate the best model."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "model")
    training.select_best_model(
        spark, employees, path, COMPACT_FAMILIES, budget=SHORT_SEARCH
    )
    return read_model_report(spark, path, "selection")


def full_budget_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regularisation at full budget, save the best model, and return all trials."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "model")
    [search] = training.select_best_model(
        spark, employees, path, [FAMILIES["logistic"]]
    )
    holdout_f1 = read_model_report(spark, path, "holdout_metrics").first().f1
    history = search.history()
    best_trial = search.best
    trials = [
        (
            trial.round_no,
            trial.candidate,
            trial.role,
            trial.position["inverse_penalty"],
            trial.fold_f1,
            trial.cv_f1,
            history[trial.round_no],
            trial is best_trial,
            holdout_f1 if trial is best_trial else None,
        )
        for trial in search.trials
    ]
    return create_literal_df(
        spark,
        trials,
        "round_no int, candidate int, role string, inverse_strength double, fold_f1 array<double>, "
        "cv_f1 double, best_f1 double, is_best boolean, holdout_f1 double",
    )


def full_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune balanced forest size at full budget, save the best model, and return all trials."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "model")
    [search] = training.select_best_model(
        spark, employees, path, [FAMILIES["balanced_forest"]]
    )
    holdout_f1 = read_model_report(spark, path, "holdout_metrics").first().f1
    history = search.history()
    best_trial = search.best
    trial_settings = (search.family.settings(trial.position) for trial in search.trials)
    trials = [
        (
            trial.round_no,
            trial.candidate,
            trial.role,
            settings.trees,
            settings.depth,
            trial.fold_f1,
            trial.cv_f1,
            history[trial.round_no],
            trial is best_trial,
            holdout_f1 if trial is best_trial else None,
        )
        for trial, settings in zip(search.trials, trial_settings, strict=True)
    ]
    return create_literal_df(
        spark,
        trials,
        "round_no int, candidate int, role string, trees int, depth int, fold_f1 array<double>, "
        "cv_f1 double, best_f1 double, is_best boolean, holdout_f1 double",
    )


def forest_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced forest's five-fold F1 on a grid of 1 to 300 trees and depths 1 to 30."""
    employees = read_table(spark, data_dir, "employees")
    return training.compare_forest_sizes(spark, employees, new_work_dir(spark, "sizes"))
