"""The dashboard document: the monthly headcount chart and the latest month's KPI cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, inline, max_by, struct

from rosterlens.analytics.headcount import (
    CARD_COLUMNS,
    CHART_COLUMNS,
    dashboard_history,
)
from rosterlens.jobs.documents import collect_sorted_list
from rosterlens.schema import MONTH_COLUMNS
from rosterlens.sources.store import Table
from rosterlens.sources.tables import EmployeeSource, load_employees

_REQUIRED_COLUMNS = ("gender", "years_at_company", *MONTH_COLUMNS)


def dashboard_document(employees_df: DataFrame) -> DataFrame:
    """Build the single-row dashboard document; empty if no employee has a valid joining month."""
    document_df = dashboard_history(employees_df).agg(
        current_timestamp().alias("generated_at"),
        F.max("month").alias("current_month"),
        max_by(struct(*CARD_COLUMNS), "month").alias("cards"),
        collect_sorted_list("month", struct(*CHART_COLUMNS)).alias("overview_chart"),
    )
    return document_df.filter(col("current_month").isNotNull())


def publish_dashboard(
    spark: SparkSession, source: EmployeeSource, path: str, label: str | None = None
) -> Table:
    """Replace the stored dashboard. The previous version stays readable if the run fails."""
    store = Table(spark, path)
    store.replace(
        dashboard_document(load_employees(spark, source, _REQUIRED_COLUMNS)), label
    )
    return store


def dashboard_rows(document_df: DataFrame) -> DataFrame:
    """Flatten the document to one row per chart month, repeating the card values on each row."""
    card_columns = [
        f"cards.{name}" for name in CARD_COLUMNS if name not in CHART_COLUMNS
    ]
    return document_df.select(inline("overview_chart"), "current_month", *card_columns)
