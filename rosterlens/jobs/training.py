"""Jobs that train, compare, tune and save attrition models.

Unless stated otherwise, each job holds out a seeded, stratified 20% test set that is never used for
training or model selection.
"""

import dataclasses
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlens.functions.draws import DEFAULT_SEED
from rosterlens.learning.auc import roc_auc
from rosterlens.learning.evaluation import (
    THRESHOLD_STEPS,
    binary_metrics,
    classification_report,
    threshold_sweep,
)
from rosterlens.learning.families import FAMILIES, WEIGHTED_LOGISTIC, Family, Settings
from rosterlens.learning.features import RATIO_FORMULAS, with_label
from rosterlens.learning.model import AttritionModel, read_model_report
from rosterlens.learning.nested_forests import rated_sizes
from rosterlens.learning.preparation import DEFAULT_PREPROCESSING_CONFIG, Recipe
from rosterlens.learning.sampling import (
    DEFAULT_FOLDS,
    stratified_split_column,
    with_split,
)
from rosterlens.learning.scaling import IMPUTATION_STRATEGIES
from rosterlens.learning.training import LARGE_ROWS, TrainingSet
from rosterlens.learning.tuning import Budget, SearchResult, tune
from rosterlens.learning.validation import CrossValidation, mean_f1
from rosterlens.schema import RAW_FEATURES
from rosterlens.session import (
    checkpoint,
    map_concurrently,
    lock_if_large,
    create_literal_df,
    repartition_across_cores,
    run_concurrently,
    temporary_copy,
)
from rosterlens.sources.store import Table
from rosterlens.sources.tables import EmployeeSource, load_employees

ALL_FAMILIES = tuple(FAMILIES.values())
FULL_BUDGET = Budget()

# Listed in tie-breaking order.
ALL_RECIPES = tuple(
    Recipe(strategy, formulas)
    for strategy in IMPUTATION_STRATEGIES
    for formulas in RATIO_FORMULAS
)

_LEADERBOARD = "family string, family_no int, fold_f1 array<double>, cv_f1 double, rank int, settings string"
_RECIPES = (
    "fill string, formulas string, fold_f1 array<double>, cv_f1 double, chosen boolean, "
    "fitted_means array<double>"
)
_SELECTION = (
    "family string, family_no int, baseline_f1 double, tuned_f1 double, gain double, "
    "best_params string, chosen boolean, "
    "holdout_auc double, holdout_f1 double, holdout_accuracy double"
)


def load_labelled(spark: SparkSession, source: EmployeeSource) -> DataFrame:
    """Load the ID, raw features, ``attrition`` and ``label`` of every employee."""
    return with_label(
        load_employees(spark, source, ("employee_id", "attrition", *RAW_FEATURES))
    )


@contextmanager
def labelled_copy(spark: SparkSession, source: EmployeeSource) -> Iterator[DataFrame]:
    """Materialize ``load_labelled`` so the source is parsed only once. Drop the copy on exit."""
    with temporary_copy(
        repartition_across_cores(load_labelled(spark, source)), "labelled"
    ) as df:
        yield df


@contextmanager
def split_copy(
    spark: SparkSession, source: EmployeeSource, seed: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the train/test split of a ``labelled_copy``, identical for all jobs with this seed."""
    with labelled_copy(spark, source) as labelled_df:
        df = with_split(labelled_df, seed=seed)
        yield df.filter(col("split") == "train"), df.filter(col("split") == "test")


def train_model(
    spark: SparkSession,
    source: EmployeeSource,
    model_path: str,
    settings: Settings,
    seed: int = DEFAULT_SEED,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
    loss_curve: bool = False,
) -> DataFrame:
    """Train and save a model, and return every employee with their ``split`` and ``probability``.

    Tree models are saved with a ``top_features`` table, and boosted models optionally with a
    ``loss_curve`` table. The saved model applies the same preprocessing ``recipe`` when scoring.
    """
    employees_df = load_labelled(spark, source)
    with labelled_copy(spark, employees_df) as labelled_df:
        split_col = stratified_split_column(labelled_df, seed=seed)
        training_set = TrainingSet.of(
            labelled_df.filter(split_col == "train"), seed, recipe
        )
        model = training_set.fit(settings)
        loss_report = (
            {"loss_curve": training_set.loss_curve(model)} if loss_curve else {}
        )
    model.save(spark, model_path, **_build_fit_reports(spark, model), **loss_report)
    return model.score(employees_df.withColumn("split", split_col))


def train_out_of_bag(
    spark: SparkSession,
    source: EmployeeSource,
    model_path: str,
    settings: Settings = FAMILIES["balanced_forest"].defaults,
    seed: int = DEFAULT_SEED,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
) -> DataFrame:
    """Train and save a balanced forest on all employees, and return out-of-bag predictions.

    No holdout is needed: each ``oob_probability`` uses only the trees not trained on that row.
    """
    with labelled_copy(spark, source) as labelled_df:
        training_set = TrainingSet.of(labelled_df, seed, recipe)
        model = training_set.fit(settings)
        oob_scores_df = training_set.out_of_bag(model)
    model.save(spark, model_path, **_build_fit_reports(spark, model))
    return oob_scores_df


def train_with_threshold(
    spark: SparkSession,
    source: EmployeeSource,
    model_path: str,
    settings: Settings,
    seed: int = DEFAULT_SEED,
    folds: int = DEFAULT_FOLDS,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
) -> DataFrame:
    """Train a model and save it with a decision threshold tuned on out-of-fold predictions.

    Returns every employee with an out-of-sample ``probability``, the ``threshold``, and the 0/1
    ``prediction`` at that threshold.
    """
    with (
        split_copy(spark, source, seed) as (train_df, test_df),
        CrossValidation(train_df, folds, seed, recipe) as cv,
    ):
        out_of_fold_df, model = run_concurrently(
            spark,
            lambda: checkpoint(cv.out_of_fold(settings)),
            lambda: TrainingSet.of(train_df, seed, recipe).fit(settings),
        )
        test_scores_df = checkpoint(
            model.score(test_df)["employee_id", "label", "split", "probability"]
        )
    sweep_df = checkpoint(threshold_sweep(out_of_fold_df))
    threshold = sweep_df.filter("chosen").first().threshold_pct / THRESHOLD_STEPS
    dataclasses.replace(model, threshold=threshold).save(
        spark, model_path, threshold_sweep=sweep_df
    )

    scores_df = test_scores_df.unionByName(
        out_of_fold_df.withColumn("split", lit("train"))
    )
    prediction = (col("probability") >= threshold).cast("int")
    return scores_df.withColumns(
        {"threshold": lit(threshold), "prediction": prediction}
    )


def compare_baselines(
    spark: SparkSession,
    source: EmployeeSource,
    path: str,
    families: Sequence[Family] = ALL_FAMILIES,
    seed: int = DEFAULT_SEED,
    folds: int = DEFAULT_FOLDS,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
) -> DataFrame:
    """Rank model families by cross-validated F1 at their default settings.

    The leaderboard is saved with the settings used. Per-fold results are persisted under ``path``,
    so an interrupted run resumes with only the unfinished fits.
    """
    defaults = [family.settings() for family in families]
    with (
        split_copy(spark, source, seed) as (train_df, _),
        CrossValidation(train_df, folds, seed, recipe, path) as cv,
    ):
        fold_scores = [
            [fold.f1 for fold in future.result()] for future in cv.start(defaults)
        ]
    mean_scores = list(map(fmean, fold_scores))
    ranked_indices = sorted(range(len(families)), key=lambda i: -mean_scores[i])
    records = [
        (
            families[i].name,
            i + 1,
            fold_scores[i],
            mean_scores[i],
            rank,
            defaults[i].as_json(),
        )
        for rank, i in enumerate(ranked_indices, start=1)
    ]
    leaderboard = Table(spark, path)
    leaderboard.replace(create_literal_df(spark, records, _LEADERBOARD))
    return leaderboard.read()


def compare_forest_sizes(
    spark: SparkSession,
    source: EmployeeSource,
    path: str,
    family: Family = FAMILIES["balanced_forest"],
    seed: int = DEFAULT_SEED,
    folds: int = DEFAULT_FOLDS,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
) -> DataFrame:
    """Save the cross-validated F1 of every forest size up to the family's maximum.

    Each row has ``trees``, ``depth``, the ``fold_f1`` scores, their mean ``cv_f1`` and its
    ``standard_error``. ``is_best`` flags the highest mean. ``is_enough`` flags the forest with the
    lowest inference cost (trees times depth) within one standard error of the best. Ties are
    broken by lower cost, then by fewer trees.
    """
    with (
        split_copy(spark, source, seed) as (train_df, _),
        CrossValidation(train_df, folds, seed, recipe) as cv,
    ):
        fold_scores = cv.forest_sizes(family.largest())
    sizes_table = Table(spark, path)
    sizes_table.replace(rated_sizes(fold_scores))
    return sizes_table.read()


def tune_families(
    spark: SparkSession,
    source: EmployeeSource,
    trials_path: str,
    families: Sequence[Family] = ALL_FAMILIES,
    seed: int = DEFAULT_SEED,
    budget: Budget = FULL_BUDGET,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
) -> list[SearchResult]:
    """Tune each family's hyperparameters on shared folds. Rerun to resume an interrupted search."""
    with (
        split_copy(spark, source, seed) as (train_df, _),
        CrossValidation(train_df, budget.folds, seed, recipe, trials_path) as cv,
    ):
        return tune(cv, families, budget, trials_path)


def select_best_model(
    spark: SparkSession,
    source: EmployeeSource,
    model_path: str,
    families: Sequence[Family] = ALL_FAMILIES,
    seed: int = DEFAULT_SEED,
    budget: Budget = FULL_BUDGET,
    recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
) -> list[SearchResult]:
    """Compare and tune the families, refit the best, evaluate it on the holdout set and save it.

    Returns the search results. The model is saved with the tables ``selection`` (one row per
    family), ``holdout_metrics``, ``holdout_classes``, ``holdout_thresholds`` and the reports from
    ``train_model``. Trials and per-fold results are persisted under ``model_path``, so a resumed
    run skips completed fits.
    """
    trials_path = f"{model_path}/trials"
    defaults = [family.settings() for family in families]
    with split_copy(spark, source, seed) as (train_df, test_df):
        with CrossValidation(train_df, budget.folds, seed, recipe, trials_path) as cv:
            training_set, searches = run_concurrently(
                spark,
                lambda: TrainingSet.of(train_df, seed, recipe),
                lambda: tune(cv, families, budget, trials_path, beside=defaults),
            )
            baselines = [mean_f1(cv.results(settings)) for settings in defaults]
        best_search = max(searches, key=lambda search: search.best.cv_f1)
        model = training_set.fit(best_search.best_settings)
        reports = _build_fit_reports(spark, model) | _build_holdout_reports(
            model, test_df
        )

    holdout_metrics = reports["holdout_metrics"].select("auc", "f1", "accuracy").first()
    records = []
    for family_no, (baseline, search) in enumerate(
        zip(baselines, searches, strict=True), start=1
    ):
        tuned_f1 = search.best.cv_f1
        is_best = search is best_search
        tuning_fields = (
            tuned_f1,
            tuned_f1 - baseline,
            _serialize_best_settings(search),
            is_best,
        )
        holdout_fields = holdout_metrics if is_best else (None, None, None)
        records.append(
            (search.family.name, family_no, baseline, *tuning_fields, *holdout_fields)
        )
    reports["selection"] = create_literal_df(spark, records, _SELECTION)
    notes = {
        "family": best_search.family.name,
        "cv_f1": best_search.best.cv_f1,
        "baseline_f1": dict(
            zip((family.name for family in families), baselines, strict=True)
        ),
    }
    dataclasses.replace(model, notes=notes).save(spark, model_path, **reports)
    return searches


def select_recipe(
    spark: SparkSession,
    source: EmployeeSource,
    model_path: str,
    settings: Settings = WEIGHTED_LOGISTIC,
    seed: int = DEFAULT_SEED,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Cross-validate ``ALL_RECIPES`` on shared folds and save a model trained with the best one.

    Both steps use the full dataset, with no holdout. Returns the ``recipes`` table, which is saved
    with the model. Its ``fitted_means`` column holds the means of the numeric and ratio features
    under each preprocessing recipe.
    """

    def evaluate_recipe(recipe: Recipe) -> tuple[TrainingSet, list[float]]:
        with (
            lock_if_large("recipe", is_large),
            CrossValidation(df, folds, seed, recipe) as cv,
        ):
            results = cv.results(settings)
        return TrainingSet.of(df, seed, recipe), [result.f1 for result in results]

    with labelled_copy(spark, source) as df:
        is_large = df.count() > LARGE_ROWS
        evaluations = map_concurrently(spark, evaluate_recipe, ALL_RECIPES)
        best_set, best_f1 = max(
            evaluations, key=lambda evaluation: fmean(evaluation[1])
        )
        model = dataclasses.replace(
            best_set.fit(settings), notes={"cv_f1": fmean(best_f1)}
        )
    records = []
    for recipe, (training_set, fold_f1) in zip(ALL_RECIPES, evaluations, strict=True):
        means = [
            scale.mean for scale in training_set.preparation.scaler.scales.values()
        ]
        cv_fields = (fold_f1, fmean(fold_f1), training_set is best_set)
        records.append((recipe.fill, recipe.formulas, *cv_fields, means))
    model.save(spark, model_path, recipes=create_literal_df(spark, records, _RECIPES))
    return read_model_report(spark, model_path, "recipes")


def _serialize_best_settings(search: SearchResult) -> str:
    return json.dumps(
        {name: getattr(search.best_settings, name) for name in search.family.bounds}
    )


def _build_fit_reports(
    spark: SparkSession, model: AttritionModel
) -> dict[str, DataFrame]:
    return {"top_features": model.top_features(spark)} if model.has_trees() else {}


def _build_holdout_reports(
    model: AttritionModel, holdout_df: DataFrame
) -> dict[str, DataFrame]:
    scores_df = checkpoint(model.score(holdout_df).select("label", "probability"))
    metrics_df = binary_metrics(scores_df).withColumn(
        "auc", roc_auc(scores_df).select("auc").scalar()
    )
    return {
        "holdout_metrics": checkpoint(metrics_df),
        "holdout_classes": classification_report(scores_df),
        "holdout_thresholds": threshold_sweep(scores_df),
    }
