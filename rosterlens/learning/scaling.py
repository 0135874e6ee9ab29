"""Impute with the exact median or zero, and standardise by the population standard deviation.

MLlib's ``Imputer`` approximates the median and its ``StandardScaler`` uses the sample standard
deviation, so both statistics are computed here, for all columns together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from rosterlens.functions.arithmetic import finite, ratio
from rosterlens.functions.literals import constant
from rosterlens.operators.selection import Distributions
from rosterlens.sources import files

IMPUTATION_STRATEGIES = ("median", "zero")


class ScalingStats(NamedTuple):
    """A column's fill value, and its mean and standard deviation after imputation."""

    filler: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    def fill(self, name: str) -> Column:
        """Replace null, NaN and infinite values in the named column with the fill value."""
        return coalesce(finite(name), lit(self.filler))

    def standardise(self, value: Column) -> Column:
        """Return the z-score, or 0 if the column was constant in the training data."""
        return (value - self.mean) / self.deviation if self.deviation else lit(0.0)


@dataclass(frozen=True)
class NumericScaler:
    """Holds the fitted ``ScalingStats`` of each numeric column, in column order."""

    scales: dict[str, ScalingStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler on ``df``. A column with no finite values is treated as constant 0."""
        return cls.fit_each(df, columns)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: str = "median",
        folds: int | None = None,
    ) -> list[Self]:
        """Fit one scaler on all rows or, given ``folds``, one per fold on the other folds."""
        distributions = Distributions(
            df, [finite(name) for name in columns], folds=folds
        )
        fill_values = (
            distributions.medians()
            if strategy == "median"
            else [0.0] * len(distributions.counts)
        )

        def compute_stats(index: int) -> ScalingStats:
            summary = distributions.summary(index, fill_values[index])
            return ScalingStats(fill_values[index], summary.mean, summary.deviation)

        stats = [
            compute_stats(index) if count else ScalingStats()
            for index, count in enumerate(distributions.counts)
        ]
        return [
            cls(dict(zip(columns, fold_stats, strict=True)))
            for fold_stats in batched(stats, len(columns))
        ]

    def columns(self) -> list[Column]:
        """Return an imputed and standardised expression for each column."""
        return [
            stats.standardise(stats.fill(name)) for name, stats in self.scales.items()
        ]

    def explain(self, df: DataFrame) -> DataFrame:
        """Return one row per employee and feature, with the imputed and scaled values."""
        feature_stats = [
            {"feature": name, **stats._asdict()} for name, stats in self.scales.items()
        ]
        ddl = "array<struct<feature:string, filler:double, mean:double, deviation:double>>"
        stats = constant(feature_stats, ddl)[col("position")]
        value = col("value")
        imputed = coalesce(value, stats["filler"])
        values = posexplode(array(*map(finite, self.scales))).alias("position", "value")
        return df.select("employee_id", values).select(
            "employee_id",
            stats["feature"].alias("feature"),
            value.isNull().alias("was_missing"),
            imputed.alias("filled_value"),
            ratio(imputed - stats["mean"], stats["deviation"]).alias("scaled_value"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted statistics to ``folder``."""
        content = {name: stats._asdict() for name, stats in self.scales.items()}
        files.write_json(spark, f"{folder}/numeric_scales.json", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a scaler written by ``save``."""
        content = files.read_json(spark, f"{folder}/numeric_scales.json")
        return cls({name: ScalingStats(**stats) for name, stats in content.items()})
