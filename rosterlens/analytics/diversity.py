"""Monthly gender, age and tenure distributions of active employees.

The employee table stores only current values, so current age and tenure are used for every month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from rosterlens.analytics.series import (
    monthly_changes,
    monthly_series,
    sum_changes,
    with_empty_groups,
)
from rosterlens.analytics.spells import clip_spells
from rosterlens.functions.arithmetic import percent, rounded
from rosterlens.functions.bands import AGE_BANDS, TENURE_BANDS, age_band, tenure_band
from rosterlens.functions.months import format_month, month_range
from rosterlens.operators.totals import alias_columns
from rosterlens.session import create_literal_df

SECTIONS = ("gender", "age", "tenure", "department_gender")
_BANDS = {"age": AGE_BANDS, "tenure": TENURE_BANDS}
_GROUP_KEYS = ("section", "department", "category")


def diversity_counts(
    employees: DataFrame, first: str, last: str, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Count active employees by period, section, department and category, with period totals.

    ``department`` is an empty string outside the department_gender section. Empty bands have a
    count of 0, while genders and periods with no active employees are omitted.
    All sections are rolled up from a single pre-aggregation of the employee table.
    """
    attributes = {
        "_gender": col("gender"),
        "_age": age_band(col("age")),
        "_tenure": tenure_band(col("years_at_company")),
    }
    if "department_gender" in sections:
        attributes["_department"] = col("department")
    company_wide = lit("")
    section_columns = {
        "total": alias_columns(department=company_wide, category=lit("all")),
        "gender": alias_columns(department=company_wide, category=col("_gender")),
        "age": alias_columns(department=company_wide, category=col("_age")),
        "tenure": alias_columns(department=company_wide, category=col("_tenure")),
        "department_gender": alias_columns(
            department=col("_department"), category=col("_gender")
        ),
    }
    section_structs = [
        struct(lit(name).alias("section"), *section_columns[name])
        for name in ("total", *sections)
    ]
    start, end = month_range(first, last)
    spells = clip_spells(employees, start, end).withColumns(attributes)
    changes = (
        monthly_changes(spells, list(attributes))
        .select("*", inline(array(*section_structs)))
        .drop(*attributes)
        .dropna(subset=["department", "category"])
    )
    all_bands = create_literal_df(
        employees.sparkSession,
        [(name, "", band) for name in sections for band in _BANDS.get(name, ())],
        "section string, department string, category string",
    )
    changes_by_group = sum_changes(with_empty_groups(changes, all_bands), _GROUP_KEYS)

    section = col("section")
    count = col("employees")
    period_total = F.sum(when(section == "total", count)).over(
        Window.partitionBy("period")
    )
    return (
        _count_active_per_period(changes_by_group, start, end, _GROUP_KEYS)
        .filter((count > 0) | section.isin(*_BANDS))
        .withColumn("period_total", period_total)
        .filter((col("period_total") > 0) & (section != "total"))
    )


def diversity_shares(employees: DataFrame, first: str, last: str) -> DataFrame:
    """Compute gender, age and tenure shares of all active employees, including unknown gender."""
    return diversity_counts(employees, first, last, ("gender", "age", "tenure")).select(
        "period",
        col("section").alias("dimension"),
        "category",
        "employees",
        rounded(percent(col("employees"), col("period_total")), 1).alias("share_pct"),
    )


def department_gender_shares(employees: DataFrame, first: str, last: str) -> DataFrame:
    """Compute monthly gender shares per department, excluding employees with a null gender."""
    keys = ["department", "gender"]
    start, end = month_range(first, last)
    changes = monthly_changes(
        clip_spells(employees.dropna(subset=keys), start, end), keys
    )
    count = col("employees")
    department_total = F.sum(count).over(Window.partitionBy("period", "department"))
    return (
        _count_active_per_period(changes, start, end, keys)
        .filter(count > 0)
        .withColumn("department_total", department_total)
        .withColumn("share_pct", rounded(percent(count, col("department_total")), 1))
    )


def _count_active_per_period(
    changes: DataFrame, start: int, end: int, by: Sequence[str]
) -> DataFrame:
    series = monthly_series(changes, lit(start), lit(end), by)
    period = format_month(col("month")).alias("period")
    return series.select(period, *by, col("active_employees").alias("employees"))
