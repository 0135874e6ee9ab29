"""Feature preprocessing and classifiers exposed as ``pyspark.ml`` pipeline stages.

They can be combined with MLlib stages, tuned with its tools, and saved in a ``PipelineModel``::

    pipeline = Pipeline(stages=[FeaturePreparer(), AttritionClassifier(family="logistic")])
    pipeline.fit(employees).save(path)
    PipelineModel.load(path).transform(new_joiners)
"""

import json
from dataclasses import replace
from typing import Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.functions.bands import DEFAULT_THRESHOLD
from rosterlens.functions.draws import DEFAULT_SEED
from rosterlens.learning.classifiers import Classifier, load_classifier
from rosterlens.learning.families import FAMILIES, Settings
from rosterlens.learning.features import with_label
from rosterlens.learning.model import AttritionModel
from rosterlens.learning.preparation import (
    DEFAULT_PREPROCESSING_CONFIG,
    FeaturePreprocessor,
    Recipe,
)
from rosterlens.learning.sampling import class_sizes
from rosterlens.learning.training import LabelledFeatures


def _text_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toString)


class _FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that save their fitted state in a directory next to their params."""

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _FittedReader(cls)


class _FittedWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_fitted(self.sparkSession, f"{path}/fitted")


class _FittedReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.load_fitted(self.sparkSession, f"{path}/fitted")
        return stage


class FeaturePreparerModel(_FittedStage):
    """Adds the engineered columns and a ``features`` vector with feature names in its metadata."""

    def __init__(self, preparation: FeaturePreprocessor | None = None):
        super().__init__()
        self.preparation = preparation

    def _transform(self, dataset: DataFrame) -> DataFrame:
        attrs = [
            {"idx": idx, "name": name}
            for idx, name in enumerate(self.preparation.slot_names())
        ]
        metadata = {"ml_attr": {"num_attrs": len(attrs), "attrs": {"numeric": attrs}}}
        preprocessed_df = self.preparation.transform(dataset)
        vector_df = preprocessed_df.withColumn(
            "features", array_to_vector(col("features"))
        )
        return vector_df.withMetadata("features", metadata)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.preparation.save(spark, path)

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        self.preparation = FeaturePreprocessor.load(spark, path)


class FeaturePreparer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation values, scales, frequencies and categories on the raw employee columns."""

    fill = _text_param("fill", "what replaces a missing number: median or zero")
    formulas = _text_param("formulas", "the ratios' formulas: training or serving")

    def __init__(
        self,
        *,
        fill: str = DEFAULT_PREPROCESSING_CONFIG.fill,
        formulas: str = DEFAULT_PREPROCESSING_CONFIG.formulas,
    ):
        super().__init__()
        self._set(fill=fill, formulas=formulas)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        config = Recipe(self.getOrDefault(self.fill), self.getOrDefault(self.formulas))
        return FeaturePreparerModel(FeaturePreprocessor.fit(dataset, config))


class AttritionClassifierModel(_FittedStage):
    """Adds the attrition ``probability`` and a ``prediction`` that is 1.0 when it exceeds 0.5."""

    settings = _text_param("settings", "all the settings of the fit, as JSON")

    def __init__(
        self, classifier: Classifier | None = None, settings: Settings | None = None
    ):
        super().__init__()
        self.classifier = classifier
        self._set(settings=settings and settings.as_json())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = col("features")
        array_df = dataset.withColumns(
            {"_vector": vector, "features": vector_to_array(vector)}
        )
        prediction = (col("probability") > DEFAULT_THRESHOLD).cast("double")
        output_columns = {"features": col("_vector"), "prediction": prediction}
        return (
            self.classifier.scored(array_df).withColumns(output_columns).drop("_vector")
        )

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.classifier.save(spark, path)

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        settings = Settings(**json.loads(self.getOrDefault(self.settings)))
        self.classifier = load_classifier(spark, path, settings)


class AttritionClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns to predict ``attrition`` from ``features``, balancing classes only during fitting."""

    family = _text_param("family", f"one of {', '.join(FAMILIES)}")
    overrides = _text_param(
        "overrides", "settings that replace the family's defaults, as JSON"
    )
    seed = Param(
        Params._dummy(), "seed", "the seed of all random draws", TypeConverters.toInt
    )

    def __init__(
        self,
        *,
        family: str = "balanced_forest",
        overrides: str = "{}",
        seed: int = DEFAULT_SEED,
    ):
        super().__init__()
        self._set(family=family, overrides=overrides, seed=seed)

    def _fit(self, dataset: DataFrame) -> AttritionClassifierModel:
        defaults = FAMILIES[self.getOrDefault(self.family)].defaults
        settings = replace(defaults, **json.loads(self.getOrDefault(self.overrides)))
        array_df = with_label(dataset).withColumn(
            "features", vector_to_array(col("features"))
        )
        train_df = array_df.select("employee_id", "label", "features")
        train_data = LabelledFeatures(
            train_df, class_sizes(train_df), self.getOrDefault(self.seed)
        )
        return AttritionClassifierModel(train_data.classifier(settings), settings)


def as_pipeline(model: AttritionModel) -> PipelineModel:
    """Convert the model to a ``PipelineModel`` that produces the same scores."""
    classifier = AttritionClassifierModel(model.classifier, model.settings)
    return PipelineModel([FeaturePreparerModel(model.preparation), classifier])
