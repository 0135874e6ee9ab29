"""Employment spells and the three definitions of "active" used in reports.

A spell is the interval from the ``joined`` month to the ``exited`` month. An unparseable joining
month means never active; an unparseable exit month means still employed. For a given month,

* the *opening* headcount excludes that month's joiners,
* the *closing* headcount excludes that month's leavers, and
* the headcount *during* the month includes both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from rosterlens.functions.bands import age_band, is_retained, tenure_band
from rosterlens.functions.literals import constant
from rosterlens.functions.months import (
    MAX_MONTH_SENTINEL,
    first_day,
    format_month,
    month_number,
    month_range,
    month_text,
    parse_month,
)
from rosterlens.schema import MONTH_COLUMNS

# Weight column: the number of employees that a row represents.
EMPLOYEE_COUNT_COLUMN = "_people"


def preaggregate_employees(employees_df: DataFrame, *by: str) -> DataFrame:
    """Count employees grouped by the ``by`` columns and the month columns.

    Every headcount, rate and forecast function accepts the result in place of the employee table,
    so several of them can share a single scan of a large table.
    """
    return employees_df.groupBy(*by, *MONTH_COLUMNS).agg(
        count("*").alias(EMPLOYEE_COUNT_COLUMN)
    )


def with_spell(employees_df: DataFrame) -> DataFrame:
    """Add the ``joined`` and ``exited`` month numbers and row weight the expressions below need."""
    return employees_df.withColumns(
        {
            "joined": parse_month(col("joining_month_year")),
            "exited": parse_month(col("termination_month_year")),
            EMPLOYEE_COUNT_COLUMN: (
                col(EMPLOYEE_COUNT_COLUMN)
                if EMPLOYEE_COUNT_COLUMN in employees_df.columns
                else lit(1)
            ),
        }
    )


def count_employees(condition: Column) -> Column:
    """Return an aggregate expression counting the employees that match ``condition``."""
    return coalesce(F.sum(when(condition, col(EMPLOYEE_COUNT_COLUMN))), lit(0))


def last_active_month() -> Column:
    """Return the exit month, or ``MAX_MONTH_SENTINEL`` if the employee has not left."""
    return coalesce("exited", lit(MAX_MONTH_SENTINEL))


def is_valid_spell() -> Column:
    """Return whether the spell has a start and does not end before it; never null."""
    return (col("joined") <= last_active_month()).eqNullSafe(True)


def active_at_open(month: int) -> Column:
    """Return whether the employee was active at the start of the month."""
    return (col("joined") < month) & (last_active_month() >= month)


def active_during(month: int) -> Column:
    """Return whether the employee was active at any time in the month."""
    return (col("joined") <= month) & (last_active_month() >= month)


def active_at_close(month: int) -> Column:
    """Return whether the employee was active at the end of the month."""
    return (col("joined") <= month) & (last_active_month() > month)


def active_span(start: int, end: int) -> tuple[Column, Column]:
    """Return a valid spell's first and last active months in a range; first > last if disjoint."""
    return greatest("joined", lit(start)), least(last_active_month(), lit(end))


def clip_spells(employees_df: DataFrame, start: int, end: int) -> DataFrame:
    """Apply ``with_spell`` and clip spells to a month range; sufficient for active status checks.

    Spells outside the range become invalid, and spells extending past it get a null ``exited``.
    """
    span_start, span_end = active_span(start, end)
    overlaps = col("joined").isNotNull() & (span_start <= span_end)
    exited = when(overlaps & (col("exited") <= end), col("exited"))
    return with_spell(employees_df).withColumns(
        {"joined": when(overlaps, span_start), "exited": exited}
    )


def tenure_years(as_of: int) -> Column:
    """Return completed years since joining, clamped between 0 and ``work_experience_years``."""
    years = floor((as_of - col("joined")) / 12)
    experience = col("work_experience_years")
    clamped_years = least(greatest(years, lit(0)), experience).cast("int")
    return when(years.isNotNull() & experience.isNotNull(), clamped_years)


def employment_spells(employees_df: DataFrame, as_of: str) -> DataFrame:
    """Return each employee's spell dates, validity flag and tenure at ``as_of``."""
    return with_spell(employees_df).select(
        "employee_id",
        first_day(col("joined")).alias("joining_date"),
        first_day(col("exited")).alias("termination_date"),
        is_valid_spell().alias("is_valid"),
        tenure_years(month_number(as_of)).alias("tenure_years"),
    )


def month_roster(employees_df: DataFrame, month: str) -> DataFrame:
    """Return the employees active during a month, with opening, closing and retained flags."""
    month_num = month_number(month)
    active_df = with_spell(employees_df).filter(active_during(month_num))
    return active_df.select(
        "employee_id",
        "department",
        "manager_id",
        active_at_open(month_num).alias("at_open"),
        active_at_close(month_num).alias("at_close"),
        is_retained().alias("retained"),
    )


def hires_and_exits(
    employees_df: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Return one row per hire or exit event in a month range, regardless of spell validity."""
    events_df = with_spell(employees_df).unpivot(
        ["employee_id", "full_name", "department", "job_role"],
        [col("joined").alias("hire"), col("exited").alias("exit")],
        "movement",
        "month",
    )
    return events_df.filter(
        col("month").between(*month_range(start_month, end_month))
    ).select(
        "employee_id",
        "movement",
        format_month(col("month")).alias("month"),
        "full_name",
        "department",
        "job_role",
    )


def employee_months(
    employees_df: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Explode to one row per employee and active month, with current bands. No join or shuffle."""
    start, end = month_range(start_month, end_month)
    span_start, span_end = active_span(start, end)
    calendar = constant(
        [month_text(month) for month in range(start, end + 1)], "array<string>"
    )
    active_months = F.slice(calendar, span_start - start + 1, span_end - span_start + 1)
    spells_df = with_spell(employees_df).select(
        "employee_id",
        "department",
        age_band(col("age")).alias("age_band"),
        tenure_band(col("years_at_company")).alias("tenure_band"),
        (last_active_month() - span_start).alias("months_completed"),
        when(is_valid_spell() & (span_start <= span_end), active_months).alias(
            "months"
        ),
    )
    return spells_df.select(
        "*", posexplode("months").alias("position", "month")
    ).select(
        "employee_id",
        "month",
        "department",
        "age_band",
        "tenure_band",
        (col("position") < col("months_completed")).alias("at_close"),
    )
