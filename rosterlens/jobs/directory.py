"""Publish the employee directory: nine unmodified columns for all current and former employees."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rosterlens.schema import DIRECTORY_COLUMNS
from rosterlens.sources.store import Table
from rosterlens.sources.tables import EmployeeSource, load_employees

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshCounts:
    """Counts of rows removed and inserted by a directory refresh."""

    removed: int
    inserted: int


def refresh_directory(
    spark: SparkSession, source: EmployeeSource, path: str, label: str | None = None
) -> RefreshCounts:
    """Fully refresh the directory. The previous version stays readable until the write commits."""
    employees_df = load_employees(spark, source, DIRECTORY_COLUMNS)
    directory = Table(spark, path)
    removed_count = directory.read().count() if directory.exists() else 0
    directory.replace(employees_df, label)
    counts = RefreshCounts(removed_count, inserted=directory.read().count())
    log.info("refreshed %s: %s", path, counts)
    return counts
