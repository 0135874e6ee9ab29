"""Arithmetic using the report conventions for rounding, division by zero and non-finite values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from rosterlens.schema import EMPLOYEE_TYPES, INT


def rounded(value: Column, decimals: int = 2) -> Column:
    """Round half to even by scaling in double precision. Never returns negative zero."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def finite(name: str) -> Column:
    """Cast the named column to double, replacing NaN and infinite values with null."""
    if EMPLOYEE_TYPES.get(name) == INT:
        return expr(f"double(`{name}`)")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(f"if(abs(`{name}`) < double('inf'), double(`{name}`), null)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or 0 if ``denominator`` is 0."""
    return ratio(numerator, denominator) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change. For a zero baseline, return 0 if unchanged and 100 otherwise."""
    changed_from_zero = (previous == 0) & (current != 0)
    return when(changed_from_zero, 100.0).otherwise(
        percent(current - previous, previous)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return greatest(lit(low), least(value, lit(high)))


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds; null at 0 and 1."""
    return log(try_divide(probability, 1 - probability))


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return the largest bin index ``i < num_bins`` such that ``probability >= i / num_bins``.

    Flooring the product would put boundary values in the wrong bin: in floating point,
    0.29 * 100 is just below 29.
    """
    nearest_edge = rint(probability * num_bins)
    bin_index = nearest_edge.cast("int") - (probability < nearest_edge / num_bins).cast(
        "int"
    )
    return least(bin_index, lit(num_bins - 1))
