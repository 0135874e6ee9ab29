"""Attrition risk lists built from any model's predicted probabilities.

``scored_df`` is a DataFrame of employees with a ``probability`` in [0, 1]. Ranking uses the
unrounded probability, with ties broken by lowest ID; ranked lists display it as a percentage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, count_if, desc

from rosterlens.analytics.performance import with_performance
from rosterlens.functions.arithmetic import percent, rounded
from rosterlens.functions.bands import (
    DEFAULT_THRESHOLD,
    HIGH_RISK,
    is_leaver,
    is_retained,
    predicted_attrition,
    risk_level,
)
from rosterlens.operators.ordered import with_row_numbers
from rosterlens.operators.ranking import top_overall, top_per_group
from rosterlens.operators.totals import with_totals
from rosterlens.session import checkpoint

HIGH_PERFORMER_THRESHOLD = 70


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Drop scores whose probability is null, NaN or outside [0, 1]."""
    return scores_df.select("employee_id", "probability").filter(
        col("probability").between(0, 1)
    )


def with_scores(employees_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Inner join employees to valid scores, adding ``probability`` and a binary ``label``."""
    labelled_df = employees_df.withColumn("label", is_leaver().cast("int"))
    return labelled_df.join(filter_valid_scores(scores_df), "employee_id")


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted_attrition`` (Yes/No), ``risk_level`` and a ``correct`` flag."""
    predicted = predicted_attrition(col("probability"))
    return scored_df.withColumns(
        {
            "predicted_attrition": predicted,
            "risk_level": risk_level(col("probability")),
            "correct": col("attrition").eqNullSafe(predicted),
        }
    )


def top_risk_by_department(scored_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the retained employees with the highest attrition risk in each department."""
    retained_df = scored_df.filter(is_retained() & col("department").isNotNull())
    return top_per_group(
        retained_df, ["department"], desc("probability"), limit
    ).select(
        "department",
        "rank",
        "employee_id",
        "full_name",
        "age",
        "job_role",
        "years_at_company",
        "engagement_score",
        "performance_rating",
        _probability_percent(),
    )


def top_risk_overall(scored_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-risk employees overall, with predicted and actual attrition."""
    return top_overall(scored_df, desc("probability"), limit).select(
        "rank",
        "employee_id",
        "full_name",
        "age",
        "department",
        "years_at_company",
        "engagement_score",
        "attrition",
        _probability_percent(),
        predicted_attrition(col("probability")).alias("prediction"),
    )


def top_false_negatives(scored_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the lowest-scored false negatives, with the overall false negative count and rate."""
    columns = (
        "employee_id",
        "full_name",
        "department",
        "years_at_company",
        "engagement_score",
    )
    leavers_df = checkpoint(
        scored_df.filter(is_leaver()).select(*columns, "probability")
    )
    is_false_negative = col("probability") <= DEFAULT_THRESHOLD
    ranked_df = top_overall(
        leavers_df.filter(is_false_negative), asc("probability"), limit
    )
    ranked_df = ranked_df.select("rank", *columns, _probability_percent())
    fn_count = count_if(is_false_negative)
    fn_pct = rounded(percent(fn_count, count("*")))
    return with_totals(ranked_df, leavers_df, total_missed=fn_count, missed_pct=fn_pct)


def high_performers_at_risk(
    employees_df: DataFrame, scores_df: DataFrame, period: str
) -> DataFrame:
    """Return all high performers at high risk, with ``priority`` numbered by descending risk."""
    high_risk_df = filter_valid_scores(scores_df).filter(col("probability") > HIGH_RISK)
    performers_df = (
        with_performance(employees_df, period)
        .join(high_risk_df, "employee_id")
        .filter(col("overall_score") >= HIGH_PERFORMER_THRESHOLD)
        .select(
            "employee_id",
            "department",
            "manager_id",
            "overall_score",
            "performance_tier",
            "probability",
        )
    )
    return with_row_numbers(
        performers_df, [desc("probability"), "employee_id"], "priority"
    )


def _probability_percent() -> Column:
    return rounded(col("probability") * 100).alias("attrition_probability")
