"""Queries that evaluate the external model's attrition probabilities."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.learning import auc, evaluation
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.risk import read_scored_employees

# Rank-sum (Mann-Whitney) form of ROC AUC, over rows with a ``mid_rank`` within their group.
_AUC = """(sum(mid_rank) FILTER (leaver) - count_if(leaver) * (count_if(leaver) + 1) / 2)
    / nullif(count_if(leaver) * count_if(NOT leaver), 0) AS auc"""
_MID_RANK = "(rank() OVER w + count(*) OVER w) / 2 AS mid_rank"


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall, specificity, F1 and MCC."""
    return evaluation.binary_metrics(read_scored_employees(spark, data_dir))


BINARY_METRICS_SQL = f"""
SELECT count(*) FILTER (NOT leaver AND p <= 5e-1) AS tn,
    count(*) FILTER (NOT leaver AND p > 5e-1) AS fp,
    count(*) FILTER (leaver AND p <= 5e-1) AS fn, count(*) FILTER (leaver AND p > 5e-1) AS tp,
    tn + fn AS predicted_no, tp + fp AS predicted_yes,
    {sql.share("tp + tn", "count(*)")} AS accuracy, {sql.share("tp", "tp + fp")} AS precision,
    {sql.share("tp", "tp + fn")} AS recall, {sql.share("tn", "tn + fp")} AS specificity,
    {sql.share("2 * tp", "2 * tp + fp + fn")} AS f1,
    {sql.share("tp * tn - fp * fn", "sqrt(1e0 * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))")}
        AS mcc
FROM ({sql.SCORED_EMPLOYEES})
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.classification_report(read_scored_employees(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH matrix AS ({BINARY_METRICS_SQL}), classes AS (
    SELECT row_name, {sql.share("hits", "predicted")} AS pr, {sql.share("hits", "n")} AS re,
        {sql.share("2 * pr * re", "pr + re")} AS f, n
    FROM (
        SELECT 'No' AS row_name, tn AS hits, predicted_no AS predicted, tn + fp AS n FROM matrix
        UNION ALL SELECT 'Yes', tp, predicted_yes, tp + fn FROM matrix
    )
)
SELECT row_name, pr AS precision, re AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, predicted_no + predicted_yes FROM matrix
UNION ALL SELECT 'macro avg', avg(pr), avg(re), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', {sql.share("sum(pr * n)", "sum(n)")},
    {sql.share("sum(re * n)", "sum(n)")}, {sql.share("sum(f * n)", "sum(n)")}, sum(n)::BIGINT
FROM classes
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return auc.roc_auc(read_scored_employees(spark, data_dir))


ROC_AUC_SQL = f"""
SELECT count(*) FILTER (leaver) AS leavers, count(*) FILTER (NOT leaver) AS stayers, {_AUC}
FROM (SELECT leaver, {_MID_RANK} FROM ({sql.SCORED_EMPLOYEES}) WINDOW w AS (ORDER BY p))
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximation of each department's ROC AUC for routine monitoring."""
    return auc.approximate_roc_auc(read_scored_employees(spark, data_dir), "department")


def model_quality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance across departments, genders and age bands."""
    return auc.quality_by_group(read_scored_employees(spark, data_dir))


MODEL_QUALITY_BY_GROUP_SQL = f"""
WITH members AS (
    SELECT leaver, p, unnest(['department', 'gender', 'age']) AS dimension,
        unnest([department, gender, {sql.AGE_BAND}]) AS category
    FROM ({sql.SCORED_EMPLOYEES})
)
SELECT dimension, category, count(*) AS employees, count(*) FILTER (leaver) AS leavers,
    count(*) FILTER (p > 5e-1) AS flagged,
    {sql.share("count(*) FILTER (leaver AND p > 5e-1)", "flagged")} AS precision,
    {sql.share("count(*) FILTER (leaver AND p > 5e-1)", "leavers")} AS recall,
    avg(p) AS mean_probability, {_AUC}
FROM (SELECT *, {_MID_RANK} FROM members WINDOW w AS (PARTITION BY dimension, category ORDER BY p))
WHERE category IS NOT NULL GROUP BY dimension, category
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 for the leaver class at 99 decision thresholds and flag the best one."""
    return evaluation.threshold_sweep(read_scored_employees(spark, data_dir))


BEST_THRESHOLD_SQL = f"""
WITH scored AS ({sql.SCORED_EMPLOYEES}), counts AS (
    SELECT pct::INT AS threshold_pct,
        (SELECT count(*) FROM scored WHERE leaver AND p >= pct / 100) AS tp,
        (SELECT count(*) FROM scored WHERE NOT leaver AND p >= pct / 100) AS fp,
        (SELECT count(*) FROM scored WHERE leaver AND p < pct / 100) AS fn
    FROM range(1, 100) AS thresholds(pct)
), sweep AS (
    SELECT *, {sql.share("tp", "tp + fp")} AS precision, {sql.share("tp", "tp + fn")} AS recall,
        {sql.share("2 * tp", "2 * tp + fp + fn")} AS f1,
        (SELECT f1 FROM ({BINARY_METRICS_SQL})) AS default_f1
    FROM counts
)
SELECT *, threshold_pct = coalesce((
    SELECT threshold_pct FROM sweep WHERE f1 > default_f1 ORDER BY f1 DESC, threshold_pct LIMIT 1
), 50) AS chosen
FROM sweep
"""


def probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, minimum and maximum of the attrition probabilities."""
    return evaluation.probability_summary(read_scored_employees(spark, data_dir))


PROBABILITY_SUMMARY_SQL = f"""
SELECT count(*) AS scored, avg(p) AS mean_probability, median(p) AS median_probability,
    min(p) AS min_probability, max(p) AS max_probability
FROM ({sql.SCORED_EMPLOYEES})
"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees in ten equal-width bins of attrition probability."""
    return evaluation.probability_histogram(read_scored_employees(spark, data_dir))


PROBABILITY_HISTOGRAM_SQL = f"""
WITH bins AS (
    SELECT n::INT AS bin_no, (n - 1) / 10 AS lower_edge, n / 10 AS upper_edge, (
        SELECT count(*) FROM ({sql.SCORED_EMPLOYEES}) WHERE p >= (n - 1) / 10 AND (p < n / 10 OR n = 10)
    ) AS employees
    FROM range(1, 11) AS numbers(n)
)
SELECT *, {sql.round_half_even(sql.share("employees", "sum(employees) OVER ()") + " * 100")} AS share_pct
FROM bins
"""
