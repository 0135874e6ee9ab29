"""Fit classifiers on one dataset, reusing all the work that does not depend on model settings."""

import math
from functools import partial
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rosterlens.functions.draws import DEFAULT_SEED
from rosterlens.learning.boosted_trees import BoostedTrees
from rosterlens.learning.boosting import BoostingDataset
from rosterlens.learning.boosting_draws import sampled_edges
from rosterlens.learning.classifiers import Classifier, MllibClassifier
from rosterlens.learning.families import (
    BAGS,
    BOOSTED,
    FOREST,
    LOGISTIC,
    OVERSAMPLE,
    WEIGHTS,
    Settings,
)
from rosterlens.learning.forest import bin_features
from rosterlens.learning.forest_growth import BinnedDataset
from rosterlens.learning.model import AttritionModel
from rosterlens.learning.preparation import (
    DEFAULT_PREPROCESSING_CONFIG,
    FeaturePreprocessor,
    Recipe,
)
from rosterlens.learning.sampling import ClassSizes, class_sizes
from rosterlens.learning.smote import generate_synthetic_rows
from rosterlens.session import (
    ThreadSafeCache,
    checkpoint_and_clean_shuffles,
    lock_if_large,
    create_literal_df,
    run_concurrently,
)

SMALLEST_CLASS = 2

# Feature vectors are many times larger than their source rows. Above this row count they are
# recomputed on every read, and the steps that need scratch space for them run one at a time.
LARGE_ROWS = 750_000

# MLlib boosts row by row. Above this row count, packing rows into blocks pays off; see ``boosting``.
MOST_ROWS_BOOSTED_SINGLY = 250_000

# Learners make many short passes, so a task should be neither tiny nor larger than memory allows.
_FEWEST_ROWS_PER_TASK = 25_000
_MOST_ROWS_PER_TASK = 250_000
_MOST_SHORT_TASKS = 32


class ClassTooSmallError(ValueError):
    """Raised when there are too few leavers or too few stayers to train on."""


class LabelledFeatures:
    """Rows of ``employee_id``, ``label`` and ``features``, balanced once and reused across fits.

    Learners that sample read from a checkpoint, so every pass sees the same rows in the same order
    even if executors are lost. Fits may be started from multiple threads.
    """

    def __init__(self, rows: DataFrame, sizes: ClassSizes, seed: int):
        if min(sizes) < SMALLEST_CLASS:
            raise ClassTooSmallError(
                f"training needs at least {SMALLEST_CLASS} people in each class, but has "
                f"{sizes.leavers} leaver(s) and {sizes.stayers} stayer(s)"
            )
        self.spark = rows.sparkSession
        self.sizes = sizes
        self.seed = seed
        self.is_large = sum(sizes) > LARGE_ROWS
        self._rows, self._shared = rows, ThreadSafeCache()

    def classifier(self, settings: Settings) -> Classifier:
        """Fit a classifier with the given settings."""
        weights = self.class_weights(settings)
        if settings.learner == FOREST:
            return self._binned(settings).forest(
                settings.trees, settings.depth, weights
            )
        sizes = self._sizes_for(settings)
        if settings.learner == BOOSTED and sum(sizes) > MOST_ROWS_BOOSTED_SINGLY:
            dataset = self._boosting_rows(settings)
            with lock_if_large("fitting", self.is_large):
                return dataset.fit(settings)
        estimator = settings.estimator(math.sumprod(sizes, weights), self.seed)
        train_df = self._examples(settings)
        with lock_if_large("fitting", self.is_large):
            return MllibClassifier(estimator.fit(train_df))

    def class_weights(self, settings: Settings) -> tuple[float, float]:
        """Return the class weights as (stayer, leaver)."""
        stayer, leaver = (
            self.sizes.balanced_weights() if settings.balancing == WEIGHTS else (1, 1)
        )
        boost = self.sizes.leaver_boost() if settings.boost_leavers else 1
        return float(stayer), float(leaver * boost * settings.leaver_weight)

    def balanced(self, settings: Settings) -> DataFrame:
        """Return the training rows. Any synthetic rows use their ``synthetic_no`` as their id."""
        df = self._vectors()
        return df.union(self._synthetic()) if settings.balancing == OVERSAMPLE else df

    def kept(self, features_df: DataFrame) -> DataFrame:
        """Checkpoint feature vectors for reuse, unless the dataset is too large."""
        return (
            features_df if self.is_large else checkpoint_and_clean_shuffles(features_df)
        )

    def _with_features(self, rows: DataFrame) -> DataFrame:
        return rows

    def _sizes_for(self, settings: Settings) -> ClassSizes:
        """Return the class sizes that a model, or one tree of a forest, is trained on."""
        per_class = {OVERSAMPLE: max(self.sizes), BAGS: min(self.sizes)}.get(
            settings.balancing
        )
        return ClassSizes(per_class, per_class) if per_class else self.sizes

    def _examples(self, settings: Settings) -> DataFrame:
        """Build the MLlib input, checkpointed because MLlib ships its plan with each of many tasks.

        A large logistic fit skips the checkpoint: it needs no ordering and packs its own copy.
        """
        stayer_weight, leaver_weight = self.class_weights(settings)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        columns = (
            col("label").cast("double").alias("label", metadata=label_metadata),
            when(col("label") == 1, leaver_weight)
            .otherwise(stayer_weight)
            .alias("weight"),
            array_to_vector(col("features")).alias("features"),
        )
        if self.is_large and settings.learner == LOGISTIC:
            return self.balanced(settings).select(*columns)

        def prepare() -> DataFrame:
            return checkpoint_and_clean_shuffles(
                self._in_order(settings).select(*columns)
            )

        return self._shared.once(
            (settings.balancing, stayer_weight, leaver_weight), prepare
        )

    def _in_order(self, settings: Settings) -> DataFrame:
        num_partitions = _num_partitions(sum(self._sizes_for(settings)))
        partitioned_df = self.balanced(settings).repartition(
            num_partitions, "employee_id"
        )
        return partitioned_df.sortWithinPartitions("employee_id", "features")

    def _boosting_rows(self, settings: Settings) -> BoostingDataset:
        """Build the boosting dataset. Vectors are shuffled and sorted only for row subsampling."""
        sizes = self._sizes_for(settings)
        weights = self.class_weights(settings)
        num_partitions = _num_partitions(sum(sizes))
        needs_order = settings.row_sample < 1

        def prepare() -> BoostingDataset:
            df = self.balanced(settings)
            compute_edges = partial(
                sampled_edges, df, num_partitions, sizes, weights, self.seed
            )
            edges = self._shared.once(
                (settings.balancing, weights, "edges"), compute_edges
            )
            columns = "employee_id", "label", bin_features(edges)
            if needs_order:
                binned_df = self._in_order(settings).select(*columns)
            else:
                binned_df = df.select(*columns).repartition(
                    num_partitions, "employee_id"
                )
            return BoostingDataset(binned_df, edges, sum(sizes), weights, self.seed)

        return self._shared.once(
            (settings.balancing, weights, needs_order, "boosting"), prepare
        )

    def _vectors(self) -> DataFrame:
        if self.is_large:
            return self._with_features(self._rows).select(
                "employee_id", "label", "features"
            )

        def prepare() -> DataFrame:
            partitioned_df = self._rows.repartition(
                _num_partitions(sum(self.sizes)), "employee_id"
            )
            features_df = self._with_features(partitioned_df).sortWithinPartitions(
                "employee_id"
            )
            return checkpoint_and_clean_shuffles(
                features_df.select("employee_id", "label", "features")
            )

        return self._shared.once("vectors", prepare)

    def _binned(self, settings: Settings) -> BinnedDataset:
        def prepare() -> BinnedDataset:
            sample_sizes = self._sizes_for(settings)
            if settings.balancing == OVERSAMPLE:
                return BinnedDataset(
                    self.balanced(settings), sample_sizes, sample_sizes, self.seed
                )
            return BinnedDataset(
                self._with_features(self._rows), self.sizes, sample_sizes, self.seed
            )

        return self._shared.once((settings.balancing, "binned"), prepare)

    def _synthetic(self) -> DataFrame:
        def oversample() -> DataFrame:
            with lock_if_large("oversampling", self.is_large):
                synthetic_df = generate_synthetic_rows(
                    self._vectors(), self.seed, self.sizes
                )
            return self.kept(synthetic_df.select("synthetic_no", "label", "features"))

        return self._shared.once("synthetic", oversample)


class TrainingSet(LabelledFeatures):
    """Labelled employees and their fitted preprocessor. No other rows leak into it or the models."""

    def __init__(
        self,
        labelled_df: DataFrame,
        sizes: ClassSizes,
        preparation: FeaturePreprocessor,
        seed: int,
    ):
        super().__init__(labelled_df, sizes, seed)
        self.preparation = preparation

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        seed: int = DEFAULT_SEED,
        recipe: Recipe = DEFAULT_PREPROCESSING_CONFIG,
    ) -> Self:
        """Create a training set by counting the rows per class and fitting the preprocessor."""
        sizes, preprocessor = run_concurrently(
            labelled_df.sparkSession,
            lambda: class_sizes(labelled_df),
            lambda: FeaturePreprocessor.fit(labelled_df, recipe),
        )
        return cls(labelled_df, sizes, preprocessor, seed)

    def fit(self, settings: Settings) -> AttritionModel:
        """Fit a model with the given settings."""
        return AttritionModel(
            self.preparation, self.classifier(settings), settings, self.seed
        )

    def loss_curve(self, model: AttritionModel) -> DataFrame:
        """Return the mean ``log_loss`` on the balanced rows after each boosting ``iteration``."""
        if model.settings.learner != BOOSTED:
            raise ValueError("only a boosted model has a loss curve")
        settings = model.settings
        classifier = model.classifier
        if isinstance(classifier, BoostedTrees):
            if model.preparation is self.preparation:
                binned_df = self._boosting_rows(settings).binned
            else:
                binned_df = self.balanced(settings).select(
                    "label", bin_features(classifier.edges)
                )
            losses = classifier.losses(binned_df, self.class_weights(settings))
        else:
            deviances = classifier.fitted.evaluateEachIteration(
                self._examples(settings)
            )
            losses = [deviance / 2 for deviance in deviances]
        return create_literal_df(
            self.spark, enumerate(losses), "iteration int, log_loss double"
        )

    def out_of_bag(self, model: AttritionModel) -> DataFrame:
        """Return ``BinnedDataset.out_of_bag`` scores for a balanced forest fitted on this set."""
        if (
            model.settings.balancing != BAGS
            or model.preparation is not self.preparation
        ):
            raise ValueError(
                "only a balanced forest of these very rows has out-of-bag scores"
            )
        return self._binned(model.settings).out_of_bag(model.classifier)

    def _with_features(self, rows: DataFrame) -> DataFrame:
        return self.preparation.transform(rows)


def _num_partitions(rows: int) -> int:
    """Return a partition count independent of cluster size, since learners sample per partition."""
    num_small_partitions = min(rows // _FEWEST_ROWS_PER_TASK, _MOST_SHORT_TASKS)
    return max(1, num_small_partitions, math.ceil(rows / _MOST_ROWS_PER_TASK))
