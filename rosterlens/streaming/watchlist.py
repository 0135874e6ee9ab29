"""Incremental top-N ranking of employees by scorecard risk within each department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from rosterlens.analytics.scorecard import SCORECARD_COLUMNS, with_risk
from rosterlens.functions.arithmetic import sigmoid
from rosterlens.functions.bands import is_retained
from rosterlens.operators.lookup import filter_by_groups, filter_by_ids, exclude_ids
from rosterlens.operators.ranking import last_per_key, top_per_group
from rosterlens.schema import UPDATE_ORDER_COLUMNS
from rosterlens.session import checkpoint
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import Table
from rosterlens.streaming.runner import start_stream

_CANDIDATE_COLUMNS = ("employee_id", "department", "logit")
_CHANGE_COLUMNS = (*UPDATE_ORDER_COLUMNS, "is_deleted")
_REQUIRED_COLUMNS = (
    *_CHANGE_COLUMNS,
    "employee_id",
    "department",
    "attrition",
    *SCORECARD_COLUMNS,
)


class RiskWatchlist:
    """Maintains ``watchlist``: the ``limit`` highest-risk retained employees per department.

    Only changed records are rescored. They are normally ranked against just the current watchlist;
    a department's other scores are reread only when one of its watchlisted employees has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        manager_offsets: DataFrame,
        limit: int = 10,
    ):
        self.output = output
        self.limit = limit
        self.watchlist = Table(spark, f"{output}/watchlist")
        self._offsets = manager_offsets
        self._scores = EmployeeTable(spark, f"{output}/scores")

    def start(
        self, employees: DataFrame, updates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Initialize from the ``employees`` snapshot if needed, then consume ``updates``."""
        if not self.watchlist.exists():
            self._scores.start_from(self._scored(employees))
            self._publish(self._scores.read())
        return start_stream(
            updates.select(*_REQUIRED_COLUMNS), self.apply, self.output, interval
        )

    def apply(self, updates: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch of updates to the watchlist."""
        if self._scores.changes.was_written_by(batch_label):
            return
        latest_df = last_per_key(updates, ["employee_id"], UPDATE_ORDER_COLUMNS)
        changes_df = self._scores.effective_changes(
            self._scored(latest_df, *_CHANGE_COLUMNS)
        )
        if not self.watchlist.was_written_by(batch_label):
            self._publish(self._contenders(changes_df), batch_label)
        self._scores.changes.add(changes_df, batch_label)

    def _scored(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Compute each record's logit, using null for employees ineligible for the watchlist."""
        logit = when(is_retained() & col("department").isNotNull(), col("logit"))
        scored_df = with_risk(records, self._offsets).withColumn("logit", logit)
        return scored_df.select(*_CANDIDATE_COLUMNS, *passthrough_columns)

    def _contenders(self, changes: DataFrame) -> DataFrame:
        candidates_df = self.watchlist.read().select(*_CANDIDATE_COLUMNS)
        affected_depts_df = checkpoint(
            filter_by_ids(candidates_df, changes).select("department").distinct()
        )
        if not affected_depts_df.isEmpty():
            dept_scores_df = self._scores.read(
                lambda df: filter_by_groups(df, affected_depts_df, "department")
            )
            unaffected_df = candidates_df.join(
                affected_depts_df, "department", "left_anti"
            )
            candidates_df = unaffected_df.unionByName(
                exclude_ids(dept_scores_df, changes).select(*_CANDIDATE_COLUMNS)
            )
        return candidates_df.unionByName(changes.select(*_CANDIDATE_COLUMNS))

    def _publish(self, candidates: DataFrame, batch_label: str | None = None) -> None:
        logit = col("logit")
        top_risks_df = top_per_group(
            candidates.filter(logit.isNotNull()),
            ["department"],
            logit.desc(),
            self.limit,
        )
        probability = sigmoid(logit).alias("probability")
        self.watchlist.replace(
            top_risks_df.select(
                "department", "rank", "employee_id", logit, probability
            ),
            batch_label,
        )
