"""Keep the employee directory in sync with the update stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlens.schema import DIRECTORY_COLUMNS, UPDATE_ORDER_COLUMNS
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.streaming.runner import start_stream


class LiveDirectory:
    """Maintains the ``directory``. Micro-batches append changes and never rewrite its snapshot."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.directory = EmployeeTable(spark, f"{output}/directory")

    def start(
        self, employees: DataFrame, updates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Bootstrap from the ``employees`` snapshot, or resume, then consume ``updates``."""
        self.directory.start_from(employees.select(*DIRECTORY_COLUMNS))
        projected = updates.select(
            *UPDATE_ORDER_COLUMNS, "is_deleted", *DIRECTORY_COLUMNS
        )
        return start_stream(projected, self.apply, self.output, interval)

    def apply(self, updates: DataFrame, label: str) -> None:
        """Apply a micro-batch of upserts and deletes, unless it has already been committed."""
        if not self.directory.changes.was_written_by(label):
            self.directory.merge(updates, label)
