"""Logistic scorecard for attrition risk, with fixed weights that require no training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, log

from rosterlens.functions.arithmetic import finite, log_odds, sigmoid
from rosterlens.operators.lookup import join_lookup
from rosterlens.operators.totals import with_totals

TARGET_RATE = 0.15

# Scorecard coefficients, in log-odds of attrition: the intercept, per-unit weights for numeric
# features (pay is transformed to log(1 + pay)), and weights for exact-match categorical flags.
INTERCEPT = -1.2
NUMERIC_WEIGHTS = {
    "age": -0.01,
    "distance_from_home_km": 0.02,
    "base_pay": -0.6,
    "engagement_score": -1.0,
    "percent_salary_hike": -0.03,
    "bonus_percent": -0.02,
    "leaves_taken_last_year": 0.02,
    "no_of_companies_worked": 0.12,
    "years_at_company": -0.05,
    "performance_rating": -0.12,
    "count_courses_done_last_year": -0.03,
    "years_since_last_promotion": 0.05,
}
FLAG_WEIGHTS = {"overtime_done": ("Yes", 0.15), "contract_type": ("Contract", 0.4)}

FIXED_WEIGHTS = {
    "intercept": INTERCEPT,
    **NUMERIC_WEIGHTS,
    **{name: weight for name, (_, weight) in FLAG_WEIGHTS.items()},
}

SCORECARD_COLUMNS = (*NUMERIC_WEIGHTS, *FLAG_WEIGHTS, "manager_id")


def scorecard_terms() -> dict[str, Column]:
    """Build each weight's feature expression. Non-finite numbers are null; null flags are 0."""
    terms = {"intercept": lit(1.0)} | {name: finite(name) for name in NUMERIC_WEIGHTS}
    terms["base_pay"] = log(1 + terms["base_pay"])
    for name, (value, _) in FLAG_WEIGHTS.items():
        terms[name] = col(name).eqNullSafe(value).cast("double")
    return terms


def with_logit(
    employees_df: DataFrame, weights: Mapping[str, float] = FIXED_WEIGHTS
) -> DataFrame:
    """Add ``logit`` and ``probability``. The input must have a ``manager_offset`` column.

    Both are null if any numeric feature is missing or invalid; null flags contribute 0.
    """
    logit = sum(term * weights[name] for name, term in scorecard_terms().items())
    scored_df = employees_df.withColumn("logit", logit + col("manager_offset"))
    return scored_df.withColumn("probability", sigmoid(col("logit")))


def with_risk(
    employees_df: DataFrame,
    offsets_df: DataFrame,
    weights: Mapping[str, float] = FIXED_WEIGHTS,
) -> DataFrame:
    """Add ``manager_offset`` (0 if missing or non-finite), ``logit`` and ``probability``."""
    lookup_df = offsets_df.select(
        "manager_id", finite("risk_offset").alias("manager_offset")
    )
    joined_df = join_lookup(employees_df, lookup_df, "manager_id")
    return with_logit(joined_df.fillna({"manager_offset": 0.0}), weights)


def calibrate_base_rate(scored_df: DataFrame, target: float = TARGET_RATE) -> DataFrame:
    """Shift every logit by the log-odds difference between ``target`` and the mean probability.

    This single step preserves the ranking; the resulting mean only approximates the target.
    """
    if not 0 < target < 1:
        raise ValueError(
            f"the target rate must lie strictly between 0 and 1, not {target}"
        )
    shift = log_odds(lit(target)) - log_odds(avg("probability"))
    return (
        with_totals(scored_df, scored_df, shift=shift)
        .withColumnRenamed("probability", "raw_probability")
        .withColumn("probability", sigmoid(col("logit") + col("shift")))
    )
