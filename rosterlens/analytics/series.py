"""Monthly headcount time series of any length, computed in a single pass over the employees.

A valid spell contributes +1 to the closing headcount in its joining month and -1 in its exit
month. These deltas are pre-aggregated by month before the shuffle, and a cumulative sum gives each
month's headcount. Invalid spells are excluded from headcounts but still count as hires and exits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from rosterlens.analytics.spells import (
    EMPLOYEE_COUNT_COLUMN,
    count_employees,
    is_valid_spell,
)
from rosterlens.functions.months import MIN_MONTH_SENTINEL, month_sequence
from rosterlens.operators.totals import alias_columns, with_totals
from rosterlens.session import checkpoint

# Non-cumulative monthly counts. Arrivals are hires with a valid spell.
FLOW_COLUMNS = ("new_hires", "departures", "arrivals")


def monthly_changes(
    spells_df: DataFrame,
    by: Sequence[str] = (),
    levels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``FLOW_COLUMNS`` and the ``total_employees`` delta by group and event month.

    ``levels`` defines additional per-employee measures to sum over employees active at month end.
    Every group gets a row, even if none of its months can be parsed.
    """
    event_signs = when(col("exited").isNull(), lit([1])).otherwise(lit([1, -1]))
    sign, is_valid = col("_sign"), is_valid_spell()
    month = when(sign < 0, col("exited")).otherwise(
        coalesce("joined", lit(MIN_MONTH_SENTINEL))
    )
    measures = {"total_employees": lit(1), **(levels or {})}
    headcount_delta = when(is_valid, sign * col(EMPLOYEE_COUNT_COLUMN))
    delta_exprs = {
        name: coalesce(F.sum(headcount_delta * measure.cast("bigint")), lit(0))
        for name, measure in measures.items()
    }
    return (
        spells_df.withColumn("_sign", explode(event_signs))
        .groupBy(*by, month.alias("month"))
        .agg(
            count_employees((sign > 0) & col("joined").isNotNull()).alias("new_hires"),
            count_employees(sign < 0).alias("departures"),
            count_employees((sign > 0) & is_valid).alias("arrivals"),
            *alias_columns(**delta_exprs),
        )
    )


def sum_changes(changes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``monthly_changes`` rows by group and month."""
    sum_exprs = [
        F.sum(name).alias(name) for name in _get_measure_columns(changes_df, by)
    ]
    return changes_df.groupBy(*by, "month").agg(*sum_exprs)


def negate_changes(changes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Negate every measure, producing deltas that retract ``changes_df``."""
    return changes_df.withColumns(
        {c: -col(c) for c in _get_measure_columns(changes_df, by)}
    )


def with_empty_groups(changes_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Append a zero-delta row per group in ``groups_df``, so groups with no events get a series."""
    zeros = {
        name: lit(0) for name in _get_measure_columns(changes_df, groups_df.columns)
    }
    return changes_df.unionByName(
        groups_df.withColumns({"month": lit(MIN_MONTH_SENTINEL), **zeros})
    )


def monthly_series(
    changes_df: DataFrame, start: Column, end: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and month from ``start`` to ``end``, filling months with no events.

    Each row has the month's flows, ``opening_employees``, ``active_employees``, and the closing
    value of ``total_employees`` and every other level. Levels include all history before ``start``.
    Each window partition has at most one row per month, regardless of the group's headcount.
    """
    levels = [
        name
        for name in _get_measure_columns(changes_df, by)
        if name not in FLOW_COLUMNS
    ]
    window = Window.partitionBy(*by).orderBy("event_month")
    event_month = col("event_month")
    month = col("month")
    is_first_event = lag(event_month).over(window).isNull()
    intervals_df = changes_df.withColumnRenamed("month", "event_month").withColumns(
        {
            **{name: F.sum(name).over(window) for name in levels},
            "growth": col("total_employees"),
            "_from": when(is_first_event, start).otherwise(
                greatest(event_month, start)
            ),
            "_to": least(lead(event_month).over(window) - 1, end),
        }
    )
    exploded_month = explode(month_sequence(col("_from"), col("_to")))
    flows = (*FLOW_COLUMNS, "growth")
    series_df = intervals_df.withColumn("month", exploded_month).select(
        *by,
        "month",
        *(
            when(month == event_month, col(name)).otherwise(0).alias(name)
            for name in flows
        ),
        *(
            when(month >= event_month, col(name)).otherwise(0).alias(name)
            for name in levels
        ),
    )
    opening_count = col("total_employees") - col("growth")
    return series_df.withColumns(
        {
            "opening_employees": opening_count,
            "active_employees": opening_count + col("arrivals"),
        }
    ).drop("growth")


def company_history(changes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``monthly_series`` from the company's first hire to its last hire or exit."""
    month, hires = col("month"), col("new_hires")
    bounds = {
        "_first": F.min(when(hires > 0, month)),
        "_last": F.max(when(hires + col("departures") > 0, month)),
    }
    if by:
        changes_df = checkpoint(changes_df)
        bounded_df = with_totals(changes_df, changes_df, **bounds)
    else:
        window = Window.partitionBy()
        bounded_df = changes_df.withColumns(
            {c: expr.over(window) for c, expr in bounds.items()}
        )
    start, end = col("_first"), col("_last")
    return monthly_series(bounded_df.filter(start.isNotNull()), start, end, by)


def company_series(spells_df: DataFrame, start: int, end: int) -> DataFrame:
    """Return the company-wide ``monthly_series`` for a fixed range, even with no employees."""
    global_group_df = spells_df.sparkSession.range(1, numPartitions=1).drop("id")
    changes_df = with_empty_groups(monthly_changes(spells_df), global_group_df)
    return monthly_series(changes_df, lit(start), lit(end))


def _get_measure_columns(changes_df: DataFrame, by: Sequence[str]) -> list[str]:
    keys = {*by, "month"}
    return [
        name
        for name in changes_df.columns
        if name not in keys and not name.startswith("_")
    ]
