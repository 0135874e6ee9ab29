"""Queries that split, weight and resample employee data for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from rosterlens.learning import sampling, smote
from rosterlens.learning.features import with_label
from rosterlens.learning.preparation import FeaturePreprocessor
from rosterlens.plans import sql_parts as sql
from rosterlens.sources.tables import read_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "employees")).select(
        "employee_id", "label"
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = with_label(read_table(spark, data_dir, "employees"))
    preprocessed = FeaturePreprocessor.fit(employees).transform(employees)
    return preprocessed.select("employee_id", "label", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign employees to a stratified 80/20 train/test split."""
    return sampling.with_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign employees to five shuffled, stratified cross-validation folds."""
    return sampling.with_folds(_read_labels(spark, data_dir))


def balanced_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's draw count in each of five class-balanced, undersampled bags."""
    bagged = sampling.with_bags(_read_labels(spark, data_dir))
    draws = posexplode(col("in_bag").cast("array<int>")).alias("bag", "draws")
    return bagged.select("*", draws).select("employee_id", "bag", "label", "draws")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance the minority class (leavers) against the majority."""
    return sampling.with_class_weights(_read_labels(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT employee_id, label,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
    CASE WHEN label = 0 THEN 1
        ELSE greatest(1, sum(1 - label) OVER () / sum(label) OVER ()) END AS boost_weight
FROM (SELECT employee_id, {sql.LABEL} AS label FROM employees)
"""


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leaver's five approximate nearest neighbours within the minority class."""
    return smote.find_nearest_leavers(_read_vectors(spark, data_dir))


def neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate nearest-neighbour search recall for each leaver whose ID is divisible by 20."""
    return smote.evaluate_neighbour_recall(_read_vectors(spark, data_dir))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SMOTE rows to balance the classes, each with the two employees it interpolates."""
    return smote.generate_synthetic_rows(_read_vectors(spark, data_dir))


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original feature vectors plus the synthetic rows that balance the classes."""
    return smote.oversample(_read_vectors(spark, data_dir))
