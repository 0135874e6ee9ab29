"""Bands and categories used to group employees in reports.

A null age, tenure or score is assigned to the last band, so band counts always sum to the total.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Band labels in report order, and the exclusive upper bound of each band except the last.
AGE_BANDS = ("18-25", "26-35", "36-45", "46-55", "56+")
_AGE_LIMITS = (26, 36, 46, 56)
TENURE_BANDS = ("<1", "1-3", "3-5", "5-10", "10+")
_TENURE_LIMITS = (1, 3, 5, 10)

# Performance tiers from best to worst, and the inclusive lower bound of each tier except the last.
PERFORMANCE_TIERS = (
    "Exceptional",
    "High Performer",
    "Solid Performer",
    "Needs Improvement",
    "Critical",
)
_TIER_THRESHOLDS = (85, 70, 55, 40)

# Exclusive attrition probability thresholds for medium risk, a positive prediction and high risk.
MEDIUM_RISK = 0.3
DEFAULT_THRESHOLD = 0.5
HIGH_RISK = 0.6


def first_match(conditions: Iterable[Column], values: Sequence) -> Column:
    """Build a CASE WHEN expression with one value per condition, plus a final ELSE value."""
    first_branch, *other_branches = zip(conditions, values[:-1], strict=True)
    case_expr = when(*first_branch)
    for condition, value in other_branches:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(values[-1])


def age_band(age: Column) -> Column:
    """Map an age to one of ``AGE_BANDS``."""
    return first_match((age < limit for limit in _AGE_LIMITS), AGE_BANDS)


def tenure_band(years: Column) -> Column:
    """Map years of tenure to one of ``TENURE_BANDS``."""
    return first_match((years < limit for limit in _TENURE_LIMITS), TENURE_BANDS)


def performance_tier(score: Column) -> Column:
    """Map a score to one of ``PERFORMANCE_TIERS``."""
    return first_match(
        (score >= threshold for threshold in _TIER_THRESHOLDS), PERFORMANCE_TIERS
    )


def risk_level(probability: Column) -> Column:
    """Map a probability to High, Medium or Low; exactly 0 maps to null."""
    conditions = (
        probability > threshold for threshold in (HIGH_RISK, MEDIUM_RISK, 0.0)
    )
    return first_match(conditions, ("High", "Medium", "Low", None))


def predicted_attrition(probability: Column) -> Column:
    """Return Yes if the probability exceeds ``DEFAULT_THRESHOLD``, otherwise No."""
    return when(probability > DEFAULT_THRESHOLD, "Yes").otherwise("No")


def is_leaver() -> Column:
    """Return whether ``attrition`` is exactly Yes; never null."""
    return col("attrition").eqNullSafe("Yes")


def is_retained() -> Column:
    """Return whether ``attrition`` is exactly No; never null."""
    return col("attrition").eqNullSafe("No")
