"""Headcount time series: dashboard chart and KPI cards, cohort retention and restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, format_string, lag, lit, when

from rosterlens.analytics.series import (
    company_history,
    monthly_changes,
    monthly_series,
    sum_changes,
)
from rosterlens.analytics.spells import is_valid_spell, with_spell
from rosterlens.analytics.updates import before_and_after
from rosterlens.functions.arithmetic import percent, ratio, rounded
from rosterlens.functions.months import MIN_MONTH_SENTINEL, format_month, month_number
from rosterlens.schema import MONTH_COLUMNS

CHART_COLUMNS = ("month", "total_employees", "new_hires", "departures")
CARD_COLUMNS = (
    "total_employees",
    "total_change_pct",
    "attrition_rate",
    "attrition_change_pct",
    "gender_ratio",
    "avg_tenure",
    "avg_tenure_change",
)


def headcount_monthly(employees: DataFrame) -> DataFrame:
    """Return opening, active and closing headcount, hires and exits for every month of history."""
    return company_history(monthly_changes(with_spell(employees))).select(
        format_month(col("month")).alias("month"),
        "opening_employees",
        "active_employees",
        "total_employees",
        "new_hires",
        "departures",
    )


def department_headcount_monthly(employees: DataFrame) -> DataFrame:
    """Return department headcount, hires, exits and attrition over the company's full history."""
    changes = monthly_changes(with_spell(employees), ["department"])
    series = company_history(changes, ["department"]).filter(
        col("department").isNotNull()
    )
    return series.select(
        "department",
        format_month(col("month")).alias("month"),
        "opening_employees",
        "total_employees",
        "new_hires",
        "departures",
        rounded(percent(col("departures"), col("opening_employees"))).alias(
            "attrition_rate"
        ),
    )


def dashboard_history(employees: DataFrame) -> DataFrame:
    """Compute the dashboard's ``CHART_COLUMNS`` and ``CARD_COLUMNS`` for every month.

    Cards describe the month-end workforce. The current and previous months' attrition rates both
    divide by the current month's opening headcount, and their change is in percentage points.
    """
    gender = col("gender")
    tenure = col("years_at_company")
    levels = {
        "males": gender.rlike(r"(?i)\Amale\z"),
        "females": gender.rlike(r"(?i)\Afemale\z"),
        "tenure_years": tenure,
        "with_tenure": tenure.isNotNull(),
    }
    series = company_history(monthly_changes(with_spell(employees), levels=levels))

    month_window = Window.orderBy("month")
    opening = col("opening_employees")
    males = col("males")
    females = col("females")
    rate = rounded(percent(col("departures"), opening))
    previous_rate = percent(lag("departures", 1, 0).over(month_window), opening)
    mean_tenure = rounded(ratio(col("tenure_years"), col("with_tenure")))
    gender_ratio = when(females == 0, format_string("%d:1", males)).otherwise(
        format_string("%.1f:1", rounded(ratio(males, females), 1))
    )
    metrics = series.select(
        *CHART_COLUMNS,
        rounded(percent(col("total_employees") - opening, opening)).alias(
            "total_change_pct"
        ),
        rate.alias("attrition_rate"),
        rounded(rate - previous_rate).alias("attrition_change_pct"),
        gender_ratio.alias("gender_ratio"),
        mean_tenure.alias("avg_tenure"),
        rounded(mean_tenure - lag(mean_tenure, 12, 0).over(month_window)).alias(
            "avg_tenure_change"
        ),
    )
    return metrics.withColumn("month", format_month(col("month")))


def cohort_retention(employees: DataFrame, as_of: str) -> DataFrame:
    """Compute monthly retention for each hire cohort, from its joining month through ``as_of``."""
    spells = with_spell(employees).filter(is_valid_spell())
    changes = monthly_changes(spells, ["joined"]).withColumn(
        "cohort_size", col("arrivals")
    )
    series = monthly_series(
        changes, col("joined"), lit(month_number(as_of)), ["joined"]
    )
    return series.select(
        format_month(col("joined")).alias("cohort"),
        (col("month") - col("joined")).alias("months_since"),
        "cohort_size",
        col("departures").alias("exits"),
        col("total_employees").alias("remaining"),
        ratio(col("total_employees"), col("cohort_size")).alias("retention"),
    )


def headcount_restatement(
    employees: DataFrame, updates: DataFrame, last: str
) -> DataFrame:
    """Return the months through ``last`` in which ``updates`` change headcount, hires or exits."""
    states = ("before", "after")
    records = before_and_after(employees.select("employee_id", *MONTH_COLUMNS), updates)
    combined_changes = monthly_changes(with_spell(records), states).filter(
        col("month") > MIN_MONTH_SENTINEL
    )
    changes_by_state = combined_changes.unpivot(
        combined_changes.drop(*states).columns, list(states), "state", "_applies"
    )
    changes = sum_changes(changes_by_state.filter("_applies"), ["state"])
    changes_with_start = changes.withColumn(
        "_first", F.min("month").over(Window.partitionBy("state"))
    )
    series = monthly_series(
        changes_with_start, col("_first"), lit(month_number(last)), ["state"]
    )

    metrics = {
        "headcount": "total_employees",
        "hires": "new_hires",
        "exits": "departures",
    }
    pivoted = series.groupBy(format_month(col("month")).alias("month")).agg(
        *(
            F.sum(when(col("state") == state, col(source_col)).otherwise(0)).alias(
                f"{metric}_{state}"
            )
            for metric, source_col in metrics.items()
            for state in states
        )
    )
    metrics_before, metrics_after = (
        array(*(f"{name}_{state}" for name in metrics)) for state in states
    )
    return pivoted.filter(metrics_before != metrics_after)
