"""Evaluate attrition risk rankings against observed outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, try_divide

from rosterlens.functions.bands import is_leaver, is_retained
from rosterlens.operators.ordered import with_group_positions
from rosterlens.operators.ranking import last_per_key
from rosterlens.schema import UPDATE_ORDER_COLUMNS

DECILES = 10


def outcomes_by_decile(scored: DataFrame, updates: DataFrame) -> DataFrame:
    """Count subsequent exits of retained employees by department and risk decile (1 is highest).

    Each employee's latest update determines their outcome; those without one count as retained.
    Deleted employees keep their rank but are excluded from ``leave_rate``, as their outcome is
    unknown. ``lift`` is that rate divided by the department's, and ``captured_share`` is the
    cumulative share of its leavers through this ``decile``. Division by zero yields null.
    """
    eligible = scored.filter(is_retained() & col("department").isNotNull())
    outcomes = updates.select(
        "employee_id", *UPDATE_ORDER_COLUMNS, "is_deleted", is_leaver().alias("left")
    )
    latest_outcomes = last_per_key(
        outcomes, ["employee_id"], UPDATE_ORDER_COLUMNS
    ).drop(*UPDATE_ORDER_COLUMNS)
    scores_with_outcomes = eligible["employee_id", "department", "probability"].join(
        latest_outcomes, "employee_id", "left"
    )
    ranked = with_group_positions(
        scores_with_outcomes, "department", [desc("probability"), "employee_id"]
    )
    decile = expr(f"int((place - 1) * {DECILES} div group_size) + 1").alias("decile")
    decile_stats = ranked.groupBy("department", decile).agg(
        count("*").alias("employees"),
        avg("probability").alias("mean_probability"),
        count_if("is_deleted").alias("erased"),
        count_if(col("left") & ~col("is_deleted")).alias("leavers"),
    )
    department_window = Window.partitionBy("department")
    known_outcome_count = col("employees") - col("erased")
    total_leavers = F.sum("leavers").over(department_window)
    rate = try_divide("leavers", known_outcome_count)
    cumulative_leavers = F.sum("leavers").over(department_window.orderBy("decile"))
    return decile_stats.withColumns(
        {
            "leave_rate": rate,
            "lift": try_divide(
                rate,
                try_divide(
                    total_leavers, F.sum(known_outcome_count).over(department_window)
                ),
            ),
            "captured_share": try_divide(cumulative_leavers, total_leavers),
        }
    )
