"""Observed attrition: monthly KPIs and year-to-date metrics by department, segment and team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    when,
)

from rosterlens.analytics.series import company_series
from rosterlens.analytics.spells import (
    active_at_open,
    active_during,
    count_employees,
    with_spell,
)
from rosterlens.functions.arithmetic import finite, percent, percent_change, rounded
from rosterlens.functions.bands import HIGH_RISK, age_band, is_retained
from rosterlens.functions.months import (
    format_month,
    year_start_month,
    month_number,
    month_range,
)
from rosterlens.operators.totals import alias_columns

SEGMENT_COLUMNS = ("department", "gender", "age_band")


def attrition_kpis(employees: DataFrame, first: str, last: str) -> DataFrame:
    """Compute monthly headcount, exits, hires and attrition rate, each with its percent change.

    Headcount includes everyone employed during the month. The current and previous months' rates
    both use the previous month's headcount as the denominator.
    """
    start, end = month_range(first, last)
    series = company_series(with_spell(employees), start - 1, end)
    total = col("active_employees")
    exits = col("departures")
    hires = col("new_hires")
    previous_total, previous_exits, previous_hires = (
        lag(metric).over(Window.orderBy("month")) for metric in (total, exits, hires)
    )
    rate = percent(exits, previous_total)
    previous_rate = percent(previous_exits, previous_total)
    metrics = alias_columns(
        total_employees=total,
        total_employees_change=rounded(percent_change(total, previous_total)),
        exits=exits,
        exits_change=rounded(percent_change(exits, previous_exits)),
        new_hires=hires,
        new_hires_change=rounded(percent_change(hires, previous_hires)),
        attrition_rate=rounded(rate),
        attrition_rate_change=rounded(percent_change(rate, previous_rate)),
    )
    kpis = series.select("month", *metrics).filter(col("month") >= start)
    return kpis.withColumn("month", format_month(col("month")))


def attrition_by_department(employees: DataFrame, as_of: str) -> DataFrame:
    """Compute each department's headcount, YTD exits and attrition rate over average headcount."""
    department_spells = with_spell(employees).filter(col("department").isNotNull())
    counts = department_spells.groupBy("department").agg(
        *alias_columns(**_ytd_count_aggregates(as_of))
    )
    return counts.select(
        "department", "total_employees", "exits_ytd", _ytd_attrition_rate()
    )


def attrition_by_segment(employees: DataFrame, as_of: str) -> DataFrame:
    """Compute YTD attrition for every combination of ``SEGMENT_COLUMNS``, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (4, 2 and 1 in column order), which distinguishes
    subtotals from null values. The cube runs on pre-aggregated counts rather than employee rows.
    """
    count_aggs = _ytd_count_aggregates(as_of)
    return (
        with_spell(employees)
        .withColumn("age_band", age_band(col("age")))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*alias_columns(**count_aggs))
        .cube(*SEGMENT_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in count_aggs),
        )
        .select("rolled_up", *SEGMENT_COLUMNS, *count_aggs, _ytd_attrition_rate())
    )


def manager_team_summary(
    employees: DataFrame, scores: DataFrame, as_of: str
) -> DataFrame:
    """Summarise each manager's span, exits, engagement and expected exits among retained staff."""
    count_aggs = _ytd_count_aggregates(as_of)
    engagement = when(active_during(month_number(as_of)), finite("engagement_score"))
    risk = when(is_retained(), col("probability"))
    direct_reports = with_spell(employees).filter(col("manager_id").isNotNull())
    return (
        direct_reports.join(scores, "employee_id", "left")
        .groupBy("manager_id")
        .agg(
            count("*").alias("span"),
            count_aggs["total_employees"].alias("active_employees"),
            count_aggs["exits_ytd"].alias("exits_ytd"),
            avg(engagement).alias("mean_engagement"),
            count(risk).alias("scored_stayers"),
            count_if(risk > HIGH_RISK).alias("high_risk"),
            coalesce(F.sum(risk), lit(0.0)).alias("expected_leavers"),
        )
    )


def _ytd_count_aggregates(as_of: str) -> dict[str, Column]:
    month = month_number(as_of)
    return {
        "opening_employees": count_employees(active_at_open(year_start_month(month))),
        "total_employees": count_employees(active_during(month)),
        "exits_ytd": count_employees(
            col("exited").between(year_start_month(month), month)
        ),
    }


def _ytd_attrition_rate() -> Column:
    average_headcount = (col("opening_employees") + col("total_employees")) / 2
    return rounded(percent(col("exits_ytd"), average_headcount)).alias("attrition_rate")
