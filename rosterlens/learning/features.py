"""The label and engineered ratio features, none of which require fitting.

There are two sets of formulas for the same three ratios. A fitted preprocessor stores which set
it was given and uses it for both training and scoring, so the two are never mixed by accident.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from rosterlens.functions.arithmetic import finite
from rosterlens.functions.bands import is_leaver
from rosterlens.operators.lookup import join_lookup
from rosterlens.operators.totals import alias_columns
from rosterlens.schema import DOUBLE, EMPLOYEE_TYPES, NUMERIC_FEATURES, RAW_FEATURES
from rosterlens.session import checkpoint

RATIOS = ("tenure_ratio", "overwork_index", "pay_per_experience")
FULL_TIME_HOURS = 160


def with_label(employees: DataFrame) -> DataFrame:
    """Add ``label``: 1 if ``attrition`` is exactly Yes, else 0."""
    return employees.withColumn("label", is_leaver().cast("int"))


def training_ratios() -> dict[str, Column]:
    """Return the training ratio expressions, keyed by column name.

    A denominator of zero years is replaced with one. The overwork index is zero for employees
    who do not work overtime.
    """

    def divide_by_years(numerator_col: str, years_col: str) -> Column:
        return col(numerator_col) / when(col(years_col) == 0, 1).otherwise(
            col(years_col)
        )

    hours_ratio = col("avg_hours_worked_per_month") / FULL_TIME_HOURS
    return {
        "tenure_ratio": divide_by_years("years_in_current_role", "years_at_company"),
        "overwork_index": when(col("overtime_done") == "Yes", hours_ratio).otherwise(
            0.0
        ),
        "pay_per_experience": divide_by_years("base_pay", "work_experience_years"),
    }


def serving_ratios() -> dict[str, Column]:
    """Return the serving ratio expressions, keyed by column name.

    Per-year ratios divide by years plus one, and the overwork index is computed regardless of
    overtime. Invalid operands produce null.
    """

    def divide_by_years(numerator_col: str, years_col: str) -> Column:
        return try_divide(finite(numerator_col), col(years_col) + 1.0)

    return {
        "tenure_ratio": divide_by_years("years_in_current_role", "years_at_company"),
        "pay_per_experience": divide_by_years("base_pay", "work_experience_years"),
        "overwork_index": finite("avg_hours_worked_per_month") / FULL_TIME_HOURS,
    }


RATIO_FORMULAS = {"training": training_ratios, "serving": serving_ratios}


def training_features(employees: DataFrame) -> DataFrame:
    """Return the raw features, training ratios and label for each employee.

    Null and non-finite numeric values are filled with zero after the ratios are computed.
    """
    zero_filled = {
        name: coalesce(finite(name), lit(0.0)).cast(EMPLOYEE_TYPES.get(name, DOUBLE))
        for name in (*NUMERIC_FEATURES, *RATIOS)
    }
    return (
        with_label(employees)
        .withColumns(training_ratios())
        .withColumns(zero_filled)
        .select("employee_id", *RAW_FEATURES, *RATIOS, "label")
    )


def serving_features(employees: DataFrame) -> DataFrame:
    """Return the serving ratios and ``manager_span`` for each employee.

    ``manager_span`` counts the direct reports of the employee's manager, including leavers.
    """
    with_manager = employees.filter(col("manager_id").isNotNull())
    spans = checkpoint(
        with_manager.groupBy("manager_id").agg(count("*").alias("manager_span"))
    )
    return join_lookup(employees, spans, "manager_id").select(
        "employee_id", *alias_columns(**serving_ratios()), "manager_span"
    )
