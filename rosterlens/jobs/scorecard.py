"""Refit the risk scorecard and score employees with the saved version."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics.scorecard import SCORECARD_COLUMNS, with_risk
from rosterlens.learning.scorecard_fit import ScorecardFit, fit_scorecard
from rosterlens.sources import files
from rosterlens.sources.store import Store
from rosterlens.sources.tables import (
    EmployeeSource,
    load_employees,
    read_table,
    table_path,
)


def refit_scorecard(spark: SparkSession, source: EmployeeSource, path: str) -> None:
    """Fit the weights and manager offsets, and atomically replace the scorecard at ``path``."""
    employees_df = load_employees(
        spark, source, ("employee_id", "attrition", *SCORECARD_COLUMNS)
    )
    scorecard = fit_scorecard(employees_df)
    with Store(spark, path).publish() as version_dir:
        scorecard.offsets.write.parquet(table_path(version_dir, "manager_offsets"))
        payload = {"weights": scorecard.weights, "employees": scorecard.employees}
        files.write_json(spark, f"{version_dir}/weights.json", payload)


def load_scorecard(spark: SparkSession, path: str) -> ScorecardFit:
    """Load the latest scorecard at ``path``, with offsets from its ``manager_offsets`` table."""
    version_dir = Store(spark, path).current().data
    offsets_df = read_table(spark, version_dir, "manager_offsets")
    return ScorecardFit(
        offsets=offsets_df, **files.read_json(spark, f"{version_dir}/weights.json")
    )


def score_with_scorecard(
    spark: SparkSession, source: EmployeeSource, path: str
) -> DataFrame:
    """Score employees with the saved scorecard.

    Returns each employee's ``manager_offset``, ``logit`` and ``probability``.
    """
    scorecard = load_scorecard(spark, path)
    employees_df = load_employees(spark, source, ("employee_id", *SCORECARD_COLUMNS))
    scored_df = with_risk(employees_df, scorecard.offsets, scorecard.weights)
    return scored_df.select("employee_id", "manager_offset", "logit", "probability")
