"""Damped-trend forecast of monthly attrition through the end of the year.

The monthly rate is exits as a percentage of opening headcount, rounded to two decimals. The
forecast starts at the year-to-date mean rate, extrapolates half of the recent trend and is clamped
between 0 and twice that mean. Each group's year is stored in one row of arrays with at most twelve
elements, so forecasting any number of groups takes a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from rosterlens.analytics.series import company_series
from rosterlens.analytics.spells import (
    active_at_open,
    active_during,
    count_employees,
    with_spell,
)
from rosterlens.functions.arithmetic import clamp, percent, rounded
from rosterlens.functions.months import (
    format_month,
    year_start_month,
    month_number,
    month_range,
    month_sequence,
)

TREND_MONTHS = 3
TREND_DAMPING = 0.5
MAX_RATE_MULTIPLIER = 2
BOUND_STDDEV_MULTIPLIER = 1.5
_STATISTIC_DECIMALS = 6


def attrition_trends(
    employees: DataFrame, as_of: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, population stddev and recent trend of YTD rates per non-null group."""
    statistics = _with_statistics(
        _compute_ytd_rates(employees, month_number(as_of), by)
    )
    return statistics.select(*by, *_round_statistics("mean_rate", "std_rate", "trend"))


def attrition_timeline(employees: DataFrame, as_of: str) -> DataFrame:
    """Return the year's twelve months: actuals through ``as_of``, then forecasts with bounds."""
    month = month_number(as_of)
    timeline = _with_statistics(_compute_ytd_rates(employees, month)).withColumn(
        "position", explode(sequence(lit(0), lit(11)))
    )
    month_index = col("position")
    predicted_rate = col("predicted_rate")
    is_predicted = col("horizon") > 0

    def select_actual_or_forecast(actuals_col: str, forecast: Column) -> Column:
        return when(is_predicted, forecast).otherwise(get(actuals_col, month_index))

    return _with_forecast(
        timeline.withColumn("horizon", month_index - month % 12)
    ).select(
        format_month(month_index + year_start_month(month)).alias("month"),
        when(is_predicted, "predicted").otherwise("actual").alias("kind"),
        select_actual_or_forecast("opening", col("headcount")).alias("total_employees"),
        select_actual_or_forecast(
            "exits", rint(_expected_exits()).cast("bigint")
        ).alias("attrition_count"),
        select_actual_or_forecast("rates", rounded(predicted_rate)).alias(
            "attrition_rate"
        ),
        when(is_predicted, rounded(col("lower_bound"))).alias("lower_bound"),
        when(is_predicted, rounded(col("upper_bound"))).alias("upper_bound"),
    )


def attrition_forecast(
    employees: DataFrame, as_of: str, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast the months after ``as_of`` per non-null, non-empty group, at constant headcount."""
    month = month_number(as_of)
    active_groups = _compute_ytd_rates(employees, month, by).filter(
        col("headcount") > 0
    )
    forecast = _with_forecast(
        _with_remaining_months(_with_statistics(active_groups))
    ).withColumns(
        {"attrition_rate": col("predicted_rate"), "expected_exits": _expected_exits()}
    )
    return forecast.select(
        *by,
        format_month(col("horizon") + month).alias("month"),
        col("headcount").alias("total_employees"),
        *_round_statistics(
            "attrition_rate", "lower_bound", "upper_bound", "expected_exits"
        ),
    )


def forecast_backtest(employees: DataFrame, first: str, last: str) -> DataFrame:
    """Compare the forecast made in each month from ``first`` with actuals through ``last``."""
    start, end = month_range(first, last)
    month, horizon = col("month"), col("horizon")
    year_window = (
        Window.partitionBy(floor(month / 12))
        .orderBy(month)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rate = _monthly_rate(col("departures"), col("opening_employees"))
    forecast_origins = (
        company_series(with_spell(employees), year_start_month(start), end)
        .select(month, collect_list(rate).over(year_window).alias("outcomes"))
        .filter(month >= start)
        .withColumn("rates", F.slice("outcomes", 1, month % 12 + 1))
    )
    backtest = (
        _with_forecast(_with_remaining_months(_with_statistics(forecast_origins)))
        .filter(month + horizon <= end)
        .withColumn("actual_rate", get("outcomes", month % 12 + horizon))
        .withColumn("forecast_error", col("predicted_rate") - col("actual_rate"))
        .select(
            format_month(month).alias("as_of"),
            format_month(month + horizon).alias("month"),
            horizon,
            *_round_statistics("predicted_rate", "lower_bound", "upper_bound"),
            *_round_statistics("actual_rate", "forecast_error"),
        )
    )
    within_bounds = col("actual_rate").between(col("lower_bound"), col("upper_bound"))
    return backtest.withColumn("within_bounds", within_bounds)


def _monthly_rate(exits: Column, opening: Column) -> Column:
    return rounded(percent(exits, opening))


def _compute_ytd_rates(
    employees: DataFrame, as_of: int, by: Sequence[str] = ()
) -> DataFrame:
    months = range(year_start_month(as_of), as_of + 1)
    grouped = with_spell(employees.dropna(subset=list(by))).groupBy(*by)
    counts = grouped.agg(
        array(*(count_employees(active_at_open(month)) for month in months)).alias(
            "opening"
        ),
        array(*(count_employees(col("exited") == month) for month in months)).alias(
            "exits"
        ),
        count_employees(active_during(as_of)).alias("headcount"),
    )
    return counts.withColumn("rates", zip_with("exits", "opening", _monthly_rate))


def _with_statistics(ytd_rates: DataFrame) -> DataFrame:
    num_months, zero = size("rates"), lit(0.0)
    deviations = transform("rates", lambda rate: rate - col("mean_rate"))
    sum_of_squares = aggregate(deviations, zero, lambda acc, x: acc + x * x)
    trend_months = least(num_months, lit(TREND_MONTHS))
    rate_change = element_at("rates", -1) - element_at("rates", -trend_months)
    return ytd_rates.withColumn(
        "mean_rate", aggregate("rates", zero, lambda acc, rate: acc + rate) / num_months
    ).withColumns(
        {
            "std_rate": sqrt(sum_of_squares / num_months),
            "trend": rate_change / trend_months,
        }
    )


def _with_remaining_months(ytd_rates: DataFrame) -> DataFrame:
    return ytd_rates.withColumn(
        "horizon", explode(month_sequence(lit(1), 12 - size("rates")))
    )


def _with_forecast(horizons: DataFrame) -> DataFrame:
    mean = col("mean_rate")
    rate = col("predicted_rate")
    extrapolated_rate = mean + col("trend") * col("horizon") * TREND_DAMPING
    margin = BOUND_STDDEV_MULTIPLIER * col("std_rate")
    return horizons.withColumn(
        "predicted_rate", clamp(extrapolated_rate, 0.0, MAX_RATE_MULTIPLIER * mean)
    ).withColumns(
        {"lower_bound": greatest(rate - margin, lit(0.0)), "upper_bound": rate + margin}
    )


def _expected_exits() -> Column:
    return col("predicted_rate") / 100 * col("headcount")


def _round_statistics(*names: str) -> list[Column]:
    return [rounded(col(name), _STATISTIC_DECIMALS).alias(name) for name in names]
