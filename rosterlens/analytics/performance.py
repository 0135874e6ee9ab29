"""Weighted performance scores, tiers and department rankings for retained employees.

Courses, raises and bonuses are normalised using company-wide min/max values among the month's
eligible employees. Former employees are not ranked, even for months in which they were active.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from rosterlens.analytics.spells import active_during, active_span, with_spell
from rosterlens.functions.arithmetic import finite, rounded
from rosterlens.functions.bands import (
    PERFORMANCE_TIERS,
    first_match,
    is_retained,
    performance_tier,
)
from rosterlens.functions.months import (
    format_month,
    month_number,
    month_range,
    parse_month,
)
from rosterlens.operators.ranking import top_per_group
from rosterlens.operators.totals import alias_columns, with_totals
from rosterlens.session import checkpoint

# Weight of each component in the overall score, in summation order.
WEIGHTS = {
    "rating_points": 0.30,
    "engagement_points": 0.20,
    "courses_points": 0.10,
    "tenure_points": 0.15,
    "hike_points": 0.10,
    "bonus_points": 0.10,
    "overtime_points": 0.05,
}
TOP_RATING = 5
NEUTRAL_POINTS = 50.0

# Overtime points by inclusive upper bound on monthly hours; the last applies above all bounds.
_OVERTIME_HOURS = (170, 190, 210)
_OVERTIME_POINTS = (90.0, 75.0, 60.0, 40.0)

# Monthly scaling bounds, as (aggregate function, source column) pairs.
_MIN_MAX_AGGREGATES = {
    "most_courses": (F.max, "count_courses_done_last_year"),
    "lowest_hike": (F.min, "percent_salary_hike"),
    "highest_hike": (F.max, "percent_salary_hike"),
    "lowest_bonus": (F.min, "bonus_percent"),
    "highest_bonus": (F.max, "bonus_percent"),
}
_RANKING_COLUMNS = (
    "rank",
    "employee_id",
    "full_name",
    "job_role",
    "overall_score",
    "performance_tier",
)


def with_performance(employees: DataFrame, period: str) -> DataFrame:
    """Return retained employees active in ``period``, with points, ``overall_score`` and tier."""
    eligible = with_spell(employees).filter(
        is_retained() & active_during(month_number(period))
    )
    return _with_score(with_totals(eligible, eligible, **_build_min_max_aggregates()))


def performance_scores(employees: DataFrame, period: str) -> DataFrame:
    """Return the seven components, overall score and tier per eligible employee in ``period``."""
    scored = with_performance(employees, period)
    return scored.select("employee_id", *WEIGHTS, "overall_score", "performance_tier")


def performance_tier_mix(employees: DataFrame, period: str) -> DataFrame:
    """Compute each department's distribution across the five tiers, including empty tiers."""
    score = col("overall_score")

    def build_tier_metrics(tier: str) -> Column:
        in_tier = col("performance_tier") == tier
        return struct(
            lit(tier).alias("performance_tier"),
            count_if(in_tier).alias("employees"),
            count_if(in_tier & score.isNull()).alias("unscored"),
            (count_if(in_tier) / count("*")).alias("share"),
            avg(when(in_tier, score)).alias("mean_score"),
        )

    return (
        with_performance(employees, period)
        .filter(col("department").isNotNull())
        .groupBy("department")
        .agg(array(*map(build_tier_metrics, PERFORMANCE_TIERS)).alias("tiers"))
        .select("department", inline("tiers"))
    )


def top_performers(employees: DataFrame, period: str, limit: int = 10) -> DataFrame:
    """Return each department's top ``limit`` employees by score in ``period``, nulls last."""
    scored = with_performance(employees, period).filter(col("department").isNotNull())
    top_ranked = top_per_group(scored, ["department"], desc("overall_score"), limit)
    month = format_month(lit(month_number(period)))
    return top_ranked.select(month.alias("period"), "department", *_RANKING_COLUMNS)


def top_performers_by_month(
    employees: DataFrame, first: str, last: str, limit: int = 10
) -> DataFrame:
    """Compute ``top_performers`` for every month in a range, in two passes regardless of length.

    Consecutive months with the same scaling bounds produce the same scores, so each employee is
    scored once per such interval they were active in. Among employees with the same active months,
    only the top scorers can qualify, so the rest are pruned before exploding to one row per month.
    """
    active_from = col("active_from")
    active_to = col("active_to")
    start, end = active_span(*month_range(first, last))
    eligible = (
        with_spell(employees)
        .withColumns({"active_from": start, "active_to": end})
        .filter(is_retained() & col("joined").isNotNull() & (active_from <= active_to))
    )
    active_months = explode(sequence(active_from, active_to))
    bounds = struct(*_MIN_MAX_AGGREGATES)
    month_window = Window.orderBy("month")
    monthly_bounds = checkpoint(
        eligible.groupBy(active_from, active_to)
        .agg(*alias_columns(**_build_min_max_aggregates()))
        .withColumn("month", active_months)
        .groupBy("month")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in _MIN_MAX_AGGREGATES.items()
            )
        )
        .withColumn("is_new", ~bounds.eqNullSafe(lag(bounds).over(month_window)))
        .withColumn("scale", count_if("is_new").over(month_window))
    )
    scale_intervals = monthly_bounds.groupBy("scale", *_MIN_MAX_AGGREGATES).agg(
        F.min("month").alias("scale_from"), F.max("month").alias("scale_to")
    )
    overlapping_intervals = F.filter(
        "scales",
        lambda s: (s["scale_from"] <= active_to) & (s["scale_to"] >= active_from),
    )
    employees_with_bounds = with_totals(
        eligible.filter(col("department").isNotNull()),
        scale_intervals,
        scales=collect_list(struct(*scale_intervals.columns)),
    ).select("*", inline(overlapping_intervals))

    score_desc = desc("overall_score")
    group_keys = ["scale", "active_from", "active_to", "department"]
    candidates = (
        top_per_group(_with_score(employees_with_bounds), group_keys, score_desc, limit)
        .withColumn("month", active_months)
        .join(broadcast(monthly_bounds.select("month", "scale")), ["month", "scale"])
    )
    top_ranked = top_per_group(candidates, ["month", "department"], score_desc, limit)
    return top_ranked.select(
        format_month(col("month")).alias("period"), "department", *_RANKING_COLUMNS
    )


def with_previous_rank(rankings: DataFrame) -> DataFrame:
    """Add each employee's rank from the previous month, or null if they were not ranked."""
    previous_month_window = (
        Window.partitionBy("employee_id")
        .orderBy(parse_month(col("period")))
        .rangeBetween(-1, -1)
    )
    return rankings.withColumn(
        "previous_rank", F.min("rank").over(previous_month_window)
    )


def _build_min_max_aggregates() -> dict[str, Column]:
    return {
        name: agg_func(finite(source_col))
        for name, (agg_func, source_col) in _MIN_MAX_AGGREGATES.items()
    }


def _with_score(employees: DataFrame) -> DataFrame:
    max_courses = col("most_courses")
    course_points = try_divide("count_courses_done_last_year", max_courses) * 100
    points = {
        "rating_points": finite("performance_rating") / TOP_RATING * 100,
        "engagement_points": finite("engagement_score") / TOP_RATING * 100,
        "courses_points": when(max_courses > 0, course_points).otherwise(
            NEUTRAL_POINTS
        ),
        "tenure_points": _tenure_points(col("years_at_company").cast("double")),
        "hike_points": _min_max_points(
            "percent_salary_hike", "lowest_hike", "highest_hike"
        ),
        "bonus_points": _min_max_points(
            "bonus_percent", "lowest_bonus", "highest_bonus"
        ),
        "overtime_points": _overtime_points(col("avg_hours_worked_per_month")),
    }
    overall_score = reduce(
        add, (col(component) * weight for component, weight in WEIGHTS.items())
    )
    return (
        employees.withColumns(points)
        .withColumn("overall_score", rounded(overall_score))
        .withColumn("performance_tier", performance_tier(col("overall_score")))
        .drop(*_MIN_MAX_AGGREGATES)
    )


def _min_max_points(value_col: str, min_col: str, max_col: str) -> Column:
    low, high = col(min_col), col(max_col)
    scaled_value = try_divide(finite(value_col) - low, high - low)
    return when(high == low, NEUTRAL_POINTS).otherwise(scaled_value * 100)


def _tenure_points(years: Column) -> Column:
    """Score tenure on a curve that peaks at three years and is constant at 70 after ten."""
    return (
        when(years < 1, 40.0)
        .when(years < 3, 60 + 10 * years)
        .when(years <= 7, 90 + 2 * (7 - years))
        .when(years <= 10, 85 - 5 * (years - 7))
        .otherwise(70.0)
    )


def _overtime_points(hours: Column) -> Column:
    """Score overtime by monthly hours; null, NaN and infinite hours fall in the lowest band."""
    points_by_hours = first_match(
        (hours <= max_hours for max_hours in _OVERTIME_HOURS), _OVERTIME_POINTS
    )
    return (
        when(col("overtime_done") == "No", 100.0)
        .when(hours == -math.inf, _OVERTIME_POINTS[-1])
        .otherwise(points_by_hours)
    )
