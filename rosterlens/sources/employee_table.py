"""A persisted table with one row per employee, supporting idempotent, out-of-order updates."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from rosterlens.operators.lookup import id_range_filter, filter_by_ids, exclude_ids
from rosterlens.operators.ranking import last_per_key
from rosterlens.schema import UPDATE_ORDER_COLUMNS
from rosterlens.session import checkpoint, repartition_across_cores
from rosterlens.sources.store import CompactingTable, Table

_TOMBSTONE_COLUMNS = ("employee_id", "is_deleted", *UPDATE_ORDER_COLUMNS)

# Commit labels for a snapshot with no updates yet, and for changes fully compacted into it.
_UNTOUCHED, _FOLDED = "untouched", "folded"


class _LatestChangesTable(CompactingTable):
    def folded(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, ["employee_id"], UPDATE_ORDER_COLUMNS)


class EmployeeTable:
    """A merge-on-read table: a large employee ``snapshot`` plus the ``changes`` made since.

    Each row records the update that produced it, and deleted employees are kept as tombstones
    with null attributes. A late-arriving older update therefore cannot overwrite a newer one or
    restore a deleted employee.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.snapshot = Table(spark, f"{path}/snapshot")
        self.changes = _LatestChangesTable(
            spark, f"{path}/changes", ordered_by="employee_id"
        )

    def start_from(self, employees: DataFrame) -> None:
        """Write the initial snapshot if none exists. Its rows count as older than any update."""
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
        if not self.snapshot.exists():
            df = repartition_across_cores(employees).sortWithinPartitions("employee_id")
            self.snapshot.replace(df.withColumns(initial_metadata), _UNTOUCHED)

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return non-deleted employees, with a ``last_update_id`` that is null if never updated.

        ``filter_fn`` is applied before the changes are merged with the snapshot, so filtered-out
        rows are never joined.
        """
        return _drop_tombstones(self._records(filter_fn))

    def records_for(self, ids: DataFrame) -> DataFrame:
        """Like ``read``, but for the given IDs only. Cost scales with the number of IDs."""
        in_id_range = id_range_filter(ids)
        stored = self.snapshot.read()
        if not self._has_changes():
            return _drop_tombstones(filter_by_ids(stored.filter(in_id_range), ids))
        stored = stored.unionByName(self.changes.read_parts())
        return _drop_tombstones(
            self.changes.folded(filter_by_ids(stored.filter(in_id_range), ids))
        )

    def effective_changes(self, updates: DataFrame) -> DataFrame:
        """Return each employee's latest update, if it is newer than the stored record.

        Adding the result to ``changes`` applies it without rewriting the snapshot.
        """
        incoming = updates.select(self.snapshot.read().columns)
        latest = last_per_key(incoming, ["employee_id"], UPDATE_ORDER_COLUMNS)
        candidates = checkpoint(_nullify_deleted_attributes(latest))
        update_sources = [self.changes.read_parts()] if self._has_changes() else []
        if not self.snapshot.was_written_by(_UNTOUCHED):
            update_sources.append(self.snapshot.read())
        if not update_sources:
            return candidates
        order_key = struct(*UPDATE_ORDER_COLUMNS)
        applied = reduce(DataFrame.unionByName, update_sources).filter(
            id_range_filter(candidates)
        )
        existing = filter_by_ids(applied, candidates).select(
            "employee_id", order_key.alias("applied")
        )
        stale = candidates.join(existing, "employee_id").filter(
            order_key <= col("applied")
        )
        stale_ids = checkpoint(stale.select("employee_id"))
        return candidates if stale_ids.isEmpty() else exclude_ids(candidates, stale_ids)

    def merge(self, updates: DataFrame, label: str | None = None) -> None:
        """Apply a batch of updates atomically, writing only the changed records."""
        self.changes.add(self.effective_changes(updates), label)

    def fold(self) -> None:
        """Compact all changes into the snapshot to make full table scans cheaper.

        Readers see the same rows after either of the two writes, so a failure between them is safe.
        """
        if self._has_changes():
            self.snapshot.replace(self._records().sortWithinPartitions("employee_id"))
            self.changes.replace(self.changes.read_parts().limit(0), _FOLDED)

    def _records(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        snapshot = filter_fn(self.snapshot.read())
        if not self._has_changes():
            return snapshot
        unchanged = exclude_ids(snapshot, self.changes.read_parts())
        return unchanged.unionByName(filter_fn(self.changes.read()))

    def _has_changes(self) -> bool:
        return self.changes.exists() and not self.changes.was_written_by(_FOLDED)


def _drop_tombstones(records: DataFrame) -> DataFrame:
    non_deleted = records.filter(~col("is_deleted")).drop("changed_at", "is_deleted")
    return non_deleted.withColumnRenamed("update_id", "last_update_id")


def _nullify_deleted_attributes(updates: DataFrame) -> DataFrame:
    attributes = struct(*updates.drop(*_TOMBSTONE_COLUMNS).columns)
    nullified = updates.withColumn("attributes", when(~col("is_deleted"), attributes))
    return nullified.select(*_TOMBSTONE_COLUMNS, "attributes.*")
