"""Preprocessing pipeline that converts raw columns into one feature vector per employee."""

from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat

from rosterlens.learning.encoding import CategoryStats, FrequencyEncoder, OneHotEncoder
from rosterlens.learning.features import RATIO_FORMULAS, RATIOS
from rosterlens.learning.scaling import IMPUTATION_STRATEGIES, NumericScaler
from rosterlens.schema import NUMERIC_FEATURES, RAW_FEATURES, require_columns
from rosterlens.session import run_concurrently
from rosterlens.sources import files


@dataclass(frozen=True)
class Recipe:
    """Selects one of ``IMPUTATION_STRATEGIES`` and one of ``RATIO_FORMULAS``."""

    fill: str = "median"
    formulas: str = "training"

    def __post_init__(self) -> None:
        if (
            self.fill not in IMPUTATION_STRATEGIES
            or self.formulas not in RATIO_FORMULAS
        ):
            raise ValueError(f"unknown fill or formulas in {self}")


DEFAULT_PREPROCESSING_CONFIG = Recipe()


@dataclass(frozen=True)
class FeaturePreprocessor:
    """The fitted scaler and encoders needed to transform new rows.

    Vectors hold the standardised numeric features, ratios and frequencies, then one-hot indicators.
    """

    recipe: Recipe
    scaler: NumericScaler
    frequencies: FrequencyEncoder
    one_hot: OneHotEncoder

    @classmethod
    def fit(
        cls, employees: DataFrame, config: Recipe = DEFAULT_PREPROCESSING_CONFIG
    ) -> Self:
        """Fit a preprocessor on ``employees``."""
        return cls.fit_each(employees, config)[0]

    @classmethod
    def fit_each(
        cls, employees: DataFrame, config: Recipe, folds: int | None = None
    ) -> list[Self]:
        """Fit one preprocessor on all rows or, given ``folds``, one per fold on the other folds.

        The number of passes over the data is independent of the number of folds.
        """
        require_columns(employees, RAW_FEATURES, "feature preparation")
        with_ratios = employees.withColumns(RATIO_FORMULAS[config.formulas]())
        numeric_columns = (*NUMERIC_FEATURES, *RATIOS)
        scalers, category_stats = run_concurrently(
            employees.sparkSession,
            lambda: NumericScaler.fit_each(
                with_ratios, numeric_columns, config.fill, folds
            ),
            lambda: CategoryStats.take_each(employees, folds),
        )
        return [
            cls(config, scaler, FrequencyEncoder.fit(stats), OneHotEncoder.fit(stats))
            for scaler, stats in zip(scalers, category_stats, strict=True)
        ]

    def slot_names(self) -> list[str]:
        """Return the vector slot names, which are also stored as ``features`` column metadata."""
        return [
            *self.scaler.scales,
            *self.frequencies.slot_names(),
            *self.one_hot.slot_names(),
        ]

    def slot_sources(self) -> list[str]:
        """Return the source column (raw feature or ratio) of each vector slot."""
        one_hot_sources = [
            name for name, values in self.one_hot.categories.items() for _ in values
        ]
        return [*self.scaler.scales, *self.frequencies.scales, *one_hot_sources]

    def engineered_columns(self) -> list[str]:
        """Return the names of the unscaled ratio and frequency columns added by ``transform``."""
        return [*RATIOS, *self.frequencies.slot_names()]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``engineered_columns`` and the ``features`` array, preserving all rows."""
        require_columns(df, ("employee_id", *RAW_FEATURES), "feature preparation")
        with_ratios = df.withColumns(RATIO_FORMULAS[self.recipe.formulas]())
        return self.frequencies.transform(with_ratios).withColumn(
            "features", self._vector
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the preprocessor and its slot names to a new ``folder``."""
        for stage in (self.scaler, self.frequencies, self.one_hot):
            stage.save(spark, folder)
        metadata = {"recipe": asdict(self.recipe), "slot_names": self.slot_names()}
        files.write_json(spark, f"{folder}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a preprocessor written by ``save``."""
        config = Recipe(
            **files.read_json(spark, f"{folder}/preparation.json")["recipe"]
        )
        stage_classes = (NumericScaler, FrequencyEncoder, OneHotEncoder)
        return cls(
            config, *(stage_class.load(spark, folder) for stage_class in stage_classes)
        )

    @cached_property
    def _vector(self) -> Column:
        numeric_features = array(*self.scaler.columns(), *self.frequencies.columns())
        indicators = map(self.one_hot.indicators, self.one_hot.categories)
        # The no-op lambda keeps this projection out of whole-stage codegen. Fused with the scan and
        # the model, it becomes one method too large for the JVM to optimise and runs half as fast.
        codegen_barrier = F.transform(array(), lambda value: value)
        vector = concat(numeric_features, *indicators, codegen_barrier)
        return vector.alias("features", metadata={"slot_names": self.slot_names()})
