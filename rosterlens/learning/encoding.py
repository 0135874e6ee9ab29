"""One-hot encoding for low-cardinality text features and frequency encoding for the rest.

One-hot categories are few by definition, so they are embedded in the query plan as literals. There
can be as many frequencies as managers, so those stay in a distributed lookup table and are joined.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    stack,
    when,
)

from rosterlens.functions.literals import constant
from rosterlens.learning.scaling import ScalingStats
from rosterlens.operators.lookup import join_lookup, lookup_size
from rosterlens.schema import RAW_FEATURES, TEXT_FEATURES
from rosterlens.session import checkpoint, create_literal_df
from rosterlens.sources import files

MAX_ONE_HOT_CARDINALITY = 20
MISSING = "__MISSING__"

_FREQUENCY_SCHEMA = "feature string, category string, frequency double"


def category_counts(employees_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of each ``category``, including null, per text ``feature``."""
    long_df = employees_df.unpivot(
        list(group_cols), list(TEXT_FEATURES), "feature", "category"
    )
    return long_df.groupBy(*group_cols, "feature", "category").count()


def column_roles(employees_df: DataFrame) -> DataFrame:
    """Return each raw feature's encoding and, for text features, the exact distinct count."""
    features_df = create_literal_df(
        employees_df.sparkSession, [(name,) for name in RAW_FEATURES], "feature string"
    )
    by_feature = category_counts(employees_df).groupBy("feature")
    cardinality_df = by_feature.agg(count("category").alias("values"))
    is_text = col("feature").isin(*TEXT_FEATURES)
    cardinality = coalesce("values", lit(0))
    encoding = (
        when(~is_text, "numeric")
        .when(cardinality > MAX_ONE_HOT_CARDINALITY, "frequency")
        .otherwise("one_hot")
    )
    return features_df.join(broadcast(cardinality_df), "feature", "left").select(
        "feature",
        encoding.alias("encoding"),
        when(is_text, cardinality).alias("distinct_values"),
    )


@dataclass(frozen=True)
class CategoryStats:
    """Category counts and one summary row per feature, used to fit both encoders."""

    counts: DataFrame
    summaries: dict[str, Row]

    @classmethod
    def take(cls, employees_df: DataFrame) -> Self:
        """Compute category statistics over all rows of ``employees_df``."""
        return cls.take_each(employees_df)[0]

    @classmethod
    def take_each(cls, employees_df: DataFrame, folds: int | None = None) -> list[Self]:
        """Compute statistics over all rows or, given ``folds``, with each fold held out in turn."""
        if folds:
            other_folds = explode(array_remove(lit(list(range(folds))), col("fold")))
            exploded_df = category_counts(employees_df, "fold").withColumn(
                "census", other_folds
            )
            by_split = exploded_df.groupBy("feature", "category", "census")
            totals_df = by_split.agg(F.sum("count").alias("count"))
        else:
            totals_df = category_counts(employees_df).withColumn("census", lit(0))
        counts_df = checkpoint(totals_df)
        non_null_count = when(
            col("category").isNotNull(), col("count").cast("decimal(18,0)")
        )
        summaries_df = counts_df.groupBy("census", "feature").agg(
            count("category").alias("categories"),
            lookup_size("category").alias("lookup_bytes"),
            F.sum("count").alias("rows"),
            F.sum(non_null_count).alias("filled"),
            F.sum(non_null_count * non_null_count).alias("squares"),
            F.sum(non_null_count * non_null_count * non_null_count).alias("cubes"),
        )
        stats = [
            cls(counts_df.filter(f"census = {n}").drop("census"), {})
            for n in range(folds or 1)
        ]
        for summary in summaries_df.collect():
            stats[summary.census].summaries[summary.feature] = summary
        return stats

    def has_many_values(self, feature: str) -> bool:
        """Return whether the feature's cardinality is too high for one-hot encoding."""
        summary = self.summaries.get(feature)
        return summary is not None and summary.categories > MAX_ONE_HOT_CARDINALITY


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder for low-cardinality text features, with categories in code-point order."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, stats: CategoryStats) -> Self:
        """Collect each feature's categories, mapping null to ``MISSING``."""
        seen = {
            name: set() for name in TEXT_FEATURES if not stats.has_many_values(name)
        }
        for feature, category, _ in stats.counts.filter(
            col("feature").isin(*seen)
        ).collect():
            seen[feature].add(MISSING if category is None else category)
        return cls(
            {feature: sorted(categories) for feature, categories in seen.items()}
        )

    def slot_names(self) -> list[str]:
        """Return the one-hot feature names in order."""
        return [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]

    def indicators(self, feature: str, kind: str = "double") -> Column:
        """Return the one-hot array for the row's category, or all zeros if it is unseen."""
        categories = self.categories[feature]
        vectors = [
            [int(category == value) for category in categories]
            for value in (None, *categories)
        ]
        position = array_position(
            constant(categories, "array<string>"), _fill_missing_category(feature)
        )
        return constant(vectors, f"array<array<{kind}>>")[position.cast("int")]

    def explain(self, df: DataFrame) -> DataFrame:
        """Return one row per employee and feature with its one-hot array and active slot name."""
        exprs = []
        for feature in self.categories:
            indicators = self.indicators(feature, "int")
            slot_name = concat(lit(f"{feature}_"), _fill_missing_category(feature))
            is_known = array_contains(indicators, 1)
            exprs += [lit(feature), when(is_known, slot_name), indicators]
        return _unpivot(
            df, exprs, "feature string, slot_name string, indicators array<int>"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the categories under ``path``."""
        files.write_json(spark, f"{path}/categories.json", self.categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder saved under ``path``."""
        return cls(files.read_json(spark, f"{path}/categories.json"))


@dataclass(frozen=True)
class FrequencyEncoder:
    """Encoder that maps each value of a high-cardinality feature to its share of non-null rows."""

    frequencies: DataFrame
    scales: dict[str, ScalingStats]
    lookup_bytes: dict[str, int]

    @classmethod
    def fit(cls, stats: CategoryStats) -> Self:
        """Compute the frequencies and their mean and standard deviation over the training rows."""
        summaries = {
            name: stats.summaries[name]
            for name in TEXT_FEATURES
            if stats.has_many_values(name)
        }
        non_null_counts = {
            name: int(summary.filled) for name, summary in summaries.items()
        }
        feature = col("feature")
        counts_df = stats.counts.filter(
            feature.isin(*summaries) & col("category").isNotNull()
        )
        frequency = (
            col("count") / constant(non_null_counts, "map<string,long>")[feature]
        ).alias("frequency")
        return cls(
            counts_df.select(feature, "category", frequency),
            {name: _frequency_scale(summary) for name, summary in summaries.items()},
            {name: summary.lookup_bytes for name, summary in summaries.items()},
        )

    def slot_names(self) -> list[str]:
        """Return the names of the columns added by ``transform``, in order."""
        return [f"{feature}_freq" for feature in self.scales]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a frequency column per feature, using 0 for null or unseen values."""
        for feature, output_col in zip(self.scales, self.slot_names(), strict=True):
            lookup_df = self.frequencies.filter(col("feature") == feature).select(
                col("category").alias(feature), col("frequency").alias(output_col)
            )
            joined_df = join_lookup(
                df, lookup_df, feature, lookup_bytes=self.lookup_bytes[feature]
            )
            df = joined_df.fillna({output_col: 0.0})
        return df

    def columns(self) -> list[Column]:
        """Return expressions that standardise the columns added by ``transform``."""
        scales_and_cols = zip(self.scales.values(), self.slot_names(), strict=True)
        return [
            scale.standardise(col(output_col)) for scale, output_col in scales_and_cols
        ]

    def explain(self, df: DataFrame) -> DataFrame:
        """Return one row per employee and feature with the category and its frequency."""
        exprs = []
        for feature, output_col in zip(self.scales, self.slot_names(), strict=True):
            exprs += [lit(feature), col(feature), col(output_col)]
        return _unpivot(self.transform(df), exprs, _FREQUENCY_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the frequencies and their statistics under ``path``."""
        self.frequencies.write.parquet(f"{path}/frequencies")
        metadata = {
            "scales": {name: scale._asdict() for name, scale in self.scales.items()},
            "lookup_bytes": self.lookup_bytes,
        }
        files.write_json(spark, f"{path}/frequency_scales.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder saved under ``path``."""
        metadata = files.read_json(spark, f"{path}/frequency_scales.json")
        return cls(
            spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies"),
            {name: ScalingStats(**scale) for name, scale in metadata["scales"].items()},
            metadata["lookup_bytes"],
        )


def _fill_missing_category(feature: str) -> Column:
    return coalesce(feature, lit(MISSING))


def _frequency_scale(summary: Row) -> ScalingStats:
    """Compute scaling stats from exact integer sums; a category's ``c`` rows get ``c / filled``."""
    row_count = summary.rows
    non_null_count = int(summary.filled)
    sum_squares = int(summary.squares)
    sum_cubes = int(summary.cubes)
    std_numerator = math.sqrt(row_count * sum_cubes - sum_squares * sum_squares)
    return ScalingStats(
        mean=sum_squares / (non_null_count * row_count),
        deviation=std_numerator / (non_null_count * row_count),
    )


def _unpivot(df: DataFrame, exprs: list[Column], ddl: str) -> DataFrame:
    """Stack ``exprs`` into one row per employee and group of expressions matching ``ddl``."""
    empty_df = create_literal_df(df.sparkSession, [], f"employee_id bigint, {ddl}")
    if not exprs:
        return empty_df
    output_cols = empty_df.columns[1:]
    stacked = stack(lit(len(exprs) // len(output_cols)), *exprs)
    return df.select("employee_id", stacked.alias(*output_cols))
