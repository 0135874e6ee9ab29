"""Update the monthly headcount chart from a stream of hires, exits and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rosterlens.analytics.headcount import CHART_COLUMNS
from rosterlens.analytics.series import (
    company_history,
    monthly_changes,
    negate_changes,
    sum_changes,
)
from rosterlens.analytics.spells import with_spell
from rosterlens.functions.months import format_month
from rosterlens.schema import MONTH_COLUMNS, UPDATE_ORDER_COLUMNS
from rosterlens.session import run_concurrently
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import CountsTable, Table
from rosterlens.streaming.runner import start_stream

_TRACKED_COLUMNS = ("employee_id", *MONTH_COLUMNS)


class LiveHeadcount:
    """Maintains the headcount ``chart`` incrementally.

    Each micro-batch retracts the monthly contributions of the records it replaces and adds those
    of the new records. Headcount is never recomputed from the full workforce.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.chart = Table(spark, f"{output}/chart")
        self._changes = CountsTable(spark, f"{output}/monthly_changes", ["month"])
        self._workforce = EmployeeTable(spark, f"{output}/workforce")

    def start(
        self, employees: DataFrame, updates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Bootstrap from the ``employees`` snapshot, or resume, then consume ``updates``."""
        if not self.chart.exists():
            run_concurrently(
                employees.sparkSession,
                lambda: self._changes.replace(monthly_changes(with_spell(employees))),
                lambda: self._workforce.start_from(employees.select(*_TRACKED_COLUMNS)),
            )
            self._draw_chart()
        projected = updates.select(
            *UPDATE_ORDER_COLUMNS, "is_deleted", *_TRACKED_COLUMNS
        )
        return start_stream(projected, self.apply, self.output, interval)

    def apply(self, updates: DataFrame, label: str) -> None:
        """Apply a micro-batch of updates to the chart."""
        if self._workforce.changes.was_written_by(label):
            return
        changed = self._workforce.effective_changes(updates)
        if not self._changes.was_written_by(label):
            added = monthly_changes(with_spell(changed.filter(~col("is_deleted"))))
            retracted = monthly_changes(
                with_spell(self._workforce.records_for(changed))
            )
            self._changes.add(
                sum_changes(added.unionByName(negate_changes(retracted))), label
            )
        self._draw_chart(label)
        self._workforce.changes.add(changed, label)

    def _draw_chart(self, label: str | None = None) -> None:
        series = company_history(self._changes.read())
        chart = series.withColumn("month", format_month(col("month"))).select(
            *CHART_COLUMNS
        )
        self.chart.replace(chart, label)
