"""Score, save and load a fitted attrition model together with its feature preprocessor."""

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, element_at, lit, when

from rosterlens.functions.bands import DEFAULT_THRESHOLD
from rosterlens.learning.classifiers import Classifier, load_classifier
from rosterlens.learning.families import FOREST, LOGISTIC, Settings
from rosterlens.learning.features import RATIOS
from rosterlens.learning.preparation import FeaturePreprocessor
from rosterlens.schema import RAW_FEATURES
from rosterlens.session import (
    create_literal_df,
    repartition_across_cores,
    run_concurrently,
)
from rosterlens.sources import files
from rosterlens.sources.store import Store

TOP_FEATURES = 30

# Features that predictions are attributed to, in the order of the ``contributions`` array.
EXPLANATION_FEATURES = (*RAW_FEATURES, *RATIOS)


@dataclass(frozen=True)
class AttritionModel:
    """A fitted classifier and the feature preprocessor used to train it.

    ``threshold`` is the minimum probability at which employees should be flagged. ``notes`` holds
    extra metadata, such as the model family and its validation scores.
    """

    preparation: FeaturePreprocessor
    classifier: Classifier
    settings: Settings
    seed: int
    threshold: float = DEFAULT_THRESHOLD
    notes: Mapping[str, Any] = field(default_factory=dict)

    def score(self, employees: DataFrame) -> DataFrame:
        """Add the engineered features and the attrition ``probability``, without refitting."""
        return self.score_vectors(
            self.preparation.transform(repartition_across_cores(employees))
        )

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Replace the preprocessed ``features`` with the attrition ``probability``."""
        return self.classifier.scored(vectors).drop("features")

    def explain(self, employees: DataFrame) -> DataFrame:
        """Score employees and add contributions for ``EXPLANATION_FEATURES``. Requires a forest.

        ``base_probability`` and ``contributions`` sum to ``probability``. One-hot and frequency
        encodings are attributed to their source column. ``main_reason`` is the feature with the
        largest positive contribution (the first on ties), or null if none is positive.
        """
        if self.settings.learner != FOREST:
            raise ValueError("only a forest can give the reasons for a risk")
        source_indices = [
            EXPLANATION_FEATURES.index(source)
            for source in self.preparation.slot_sources()
        ]
        vectors = self.preparation.transform(repartition_across_cores(employees))
        explanation = col("explanation")
        contributions = explanation["contributions"]
        max_contribution = array_max(contributions)
        top_feature = element_at(
            lit(list(EXPLANATION_FEATURES)),
            array_position(contributions, max_contribution).cast("int"),
        )
        explained_df = self.classifier.explained(
            vectors, source_indices, len(EXPLANATION_FEATURES)
        ).withColumns(
            {
                "probability": explanation["probability"],
                "base_probability": lit(self.classifier.base_probability()),
                "contributions": contributions,
                "main_reason": when(max_contribution > 0, top_feature),
            }
        )
        explained_df = explained_df.drop("features", "explanation")
        return explained_df.withMetadata(
            "contributions", {"features": EXPLANATION_FEATURES}
        )

    def has_trees(self) -> bool:
        """Return whether the model is tree-based and therefore has feature importances."""
        return self.settings.learner != LOGISTIC

    def top_features(self, spark: SparkSession, limit: int = TOP_FEATURES) -> DataFrame:
        """Return the top ``limit`` vector slots by normalised impurity-based importance."""
        if not self.has_trees():
            raise ValueError("only models made of trees have feature importances")
        importances = self.classifier.importances()
        normalised = (importances / (importances.sum() or 1.0)).tolist()
        named_importances = zip(self.preparation.slot_names(), normalised, strict=True)
        top_slots = sorted(named_importances, key=lambda slot: (-slot[1], slot[0]))[
            :limit
        ]
        ranked = [(rank, *slot) for rank, slot in enumerate(top_slots, start=1)]
        return create_literal_df(
            spark, ranked, "rank int, feature string, importance double"
        )

    def metadata(self) -> dict[str, Any]:
        """Return the model metadata as a plain dictionary."""
        return {
            "settings": dataclasses.asdict(self.settings),
            "seed": self.seed,
            "threshold": self.threshold,
            "notes": dict(self.notes),
        }

    def save(self, spark: SparkSession, path: str, **reports: DataFrame) -> str:
        """Atomically publish the model to ``path``, along with ``reports`` as Parquet tables.

        Returns the folder of the new version.
        """
        with Store(spark, path).publish() as folder:
            run_concurrently(
                spark,
                partial(self.preparation.save, spark, f"{folder}/preparation"),
                partial(self.classifier.save, spark, f"{folder}/classifier"),
                *(
                    partial(df.write.parquet, f"{folder}/{name}")
                    for name, df in reports.items()
                ),
            )
            files.write_json(spark, f"{folder}/metadata.json", self.metadata())
        return folder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model at ``path``, or raise ``NoCommittedVersionError`` if absent."""
        folder = Store(spark, path).current().data
        metadata = files.read_json(spark, f"{folder}/metadata.json")
        settings = Settings(**metadata.pop("settings"))
        classifier = load_classifier(spark, f"{folder}/classifier", settings)
        preprocessor = FeaturePreprocessor.load(spark, f"{folder}/preparation")
        return cls(preprocessor, classifier, settings, **metadata)


def read_model_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a report saved with the latest model at ``path``."""
    return spark.read.parquet(f"{Store(spark, path).current().data}/{name}")
