"""Wrapper that gives fitted MLlib classifiers the same interface as ``Forest``."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from rosterlens.learning.boosted_trees import EDGES_FILE, BoostedTrees
from rosterlens.learning.families import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    VOTE_COLUMN,
    Settings,
)
from rosterlens.learning.forest import Forest
from rosterlens.sources import files

_MODEL_TYPES = {LOGISTIC: LogisticRegressionModel, BOOSTED: GBTClassificationModel}


@dataclass(frozen=True)
class MllibClassifier:
    """Wrapper for an MLlib model fitted with ``Settings.estimator``."""

    fitted: Model

    def scored(self, features_df: DataFrame) -> DataFrame:
        """Add the attrition ``probability`` and convert the ``features`` array to a vector."""
        feature_vector = array_to_vector(col("features"))
        predictions_df = self.fitted.transform(
            features_df.withColumn("features", feature_vector)
        )
        # Very large values can overflow in opposite directions and produce NaN; fall back to 0.5.
        probability = nanvl(vector_to_array(col(VOTE_COLUMN))[1], lit(0.5))
        return predictions_df.withColumn("probability", probability).drop(VOTE_COLUMN)

    def importances(self) -> np.ndarray:
        """Return the impurity-based feature importances."""
        return self.fitted.featureImportances.toArray()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        self.fitted.save(path)


Classifier = MllibClassifier | Forest | BoostedTrees


def load_classifier(spark: SparkSession, path: str, settings: Settings) -> Classifier:
    """Load a saved classifier that was fitted with ``settings``."""
    if settings.learner == FOREST:
        return Forest.load(spark, path)
    if settings.learner == BOOSTED and files.has_glob_match(spark, path, EDGES_FILE):
        return BoostedTrees.load(spark, path)
    return MllibClassifier(_MODEL_TYPES[settings.learner].load(path))
