"""Resumable monthly pipeline from raw CSV exports to the employee directory and reports.

Each stage ends in one atomic write labelled with the run ID. The label serves as the stage's
completion marker, so stage status is always consistent with the stored data.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, flatten, lit, size, xxhash64

from rosterlens.functions.months import month_number, month_range
from rosterlens.jobs.dashboard import publish_dashboard
from rosterlens.jobs.directory import refresh_directory
from rosterlens.jobs.diversity import diversity_store, publish_diversity
from rosterlens.jobs.ingest import ingest_employees
from rosterlens.jobs.performance import performance_store, publish_performance
from rosterlens.session import map_concurrently, create_literal_df
from rosterlens.sources import files
from rosterlens.sources.store import Table
from rosterlens.sources.tables import resolve_format_and_path

log = logging.getLogger(__name__)

LOAD = "employees"
REPORTS = ("directory", "dashboard", "diversity", "performance")


class StageError(RuntimeError):
    """A stage of the monthly run failed. Completed stages keep their output."""


@dataclass(frozen=True)
class MonthlyRun:
    """A pipeline run that ingests one input batch and builds reports for the given periods.

    ``source`` is a directory of CSV files or a Parquet table of raw lines. The employees, the
    quarantine and each of the ``REPORTS`` are written to separate stores under ``output``.
    """

    spark: SparkSession
    source: str
    output: str
    first_period: str
    last_period: str
    performance_period: str

    def __post_init__(self) -> None:
        month_range(self.first_period, self.last_period)
        month_number(self.performance_period)

    @cached_property
    def run_id(self) -> str:
        """Deterministic hash of the periods and each input file's path, size and mtime."""
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        _, path = resolve_format_and_path(self.spark, self.source)
        input_fingerprint = (
            files.list_data_files(self.spark, path).agg(digest).first()[0]
        )
        run_key = (
            input_fingerprint,
            self.first_period,
            self.last_period,
            self.performance_period,
        )
        return hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]

    def finished_stages(self) -> list[str]:
        """Return the stages whose stored output was written by this run."""
        return [
            stage
            for stage in (LOAD, *REPORTS)
            if self._store(stage).was_written_by(self.run_id)
        ]

    def run(self, reports: Sequence[str] = REPORTS) -> list[str]:
        """Ingest the batch, build ``reports`` concurrently and return the stages that ran."""
        unknown = sorted(set(reports) - set(REPORTS))
        if unknown:
            raise ValueError(
                f"unknown report(s) {unknown}; choose from {list(REPORTS)}"
            )
        finished = self.finished_stages()
        pending = [
            stage for stage in dict.fromkeys((LOAD, *reports)) if stage not in finished
        ]
        log.info(
            "run %s has finished %s and still needs %s", self.run_id, finished, pending
        )
        if LOAD in pending:
            self._run_stage(LOAD)
        map_concurrently(
            self.spark, self._run_stage, [stage for stage in pending if stage != LOAD]
        )
        return pending

    def inventory(self) -> DataFrame:
        """Summarize the report stores as an ``employees`` count per ``target`` and ``period``."""
        performer_count = size(flatten("departmentTopPerformers.topPerformers"))
        summary_columns = {
            "directory": (lit("all"), count("*")),
            "dashboard": ("current_month", "cards.total_employees"),
            "diversity": ("period", "totalActiveEmployees"),
            "performance": ("period", performer_count),
        }
        summary_dfs = [
            self._store(stage).read().select(lit(stage), *columns)
            for stage, columns in summary_columns.items()
            if self._store(stage).exists()
        ]
        empty_df = create_literal_df(
            self.spark, [], "target string, period string, employees bigint"
        )
        return reduce(DataFrame.union, summary_dfs, empty_df)

    def _run_stage(self, stage: str) -> None:
        try:
            self._publish(stage)
        except Exception as error:
            raise StageError(
                f"stage {stage} of run {self.run_id} failed: {error}"
            ) from error
        log.info("run %s finished stage %s", self.run_id, stage)

    def _publish(self, stage: str) -> None:
        spark = self.spark
        path = self._path(stage)
        label = self.run_id
        employees_path = self._path(LOAD)
        if stage == LOAD:
            ingest_employees(spark, self.source, path, self._path("quarantine"), label)
        elif stage == "directory":
            refresh_directory(spark, employees_path, path, label)
        elif stage == "dashboard":
            publish_dashboard(spark, employees_path, path, label)
        elif stage == "diversity":
            publish_diversity(
                spark, employees_path, path, self.first_period, self.last_period, label
            )
        else:
            publish_performance(
                spark, employees_path, path, self.performance_period, label=label
            )

    def _store(self, stage: str) -> Table:
        store_factories = {
            "diversity": diversity_store,
            "performance": performance_store,
        }
        return store_factories.get(stage, Table)(self.spark, self._path(stage))

    def _path(self, name: str) -> str:
        return f"{self.output}/{name}"
