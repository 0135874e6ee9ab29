"""Purge erased employees from the stored tables and reports that reference them.

Nothing is recomputed: report metrics are unchanged, and lists keep their original ranks, with gaps.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    flatten,
    transform,
)

from rosterlens.jobs.attrition import attrition_store
from rosterlens.jobs.performance import performance_store
from rosterlens.operators.lookup import filter_by_ids, exclude_ids
from rosterlens.operators.ranking import last_per_key
from rosterlens.schema import UPDATE_ORDER_COLUMNS
from rosterlens.session import checkpoint, map_concurrently
from rosterlens.sources.store import PeriodTable, Table

log = logging.getLogger(__name__)


class IncompleteErasureError(RuntimeError):
    """Erased employees' data may remain in directories the library is not allowed to delete."""


@dataclass(frozen=True)
class PurgeResult:
    """A store's purged record count and the stale directories that may still hold erased data.

    The library only deletes data written by the current run. Directories from earlier runs are
    listed in ``left_to_remove`` and must also be deleted to complete the erasure.
    """

    removed: int
    left_to_remove: Sequence[str]


def get_erased_ids(updates_df: DataFrame) -> DataFrame:
    """Return the IDs of employees whose latest update is a deletion."""
    changes_df = updates_df.select("employee_id", "is_deleted", *UPDATE_ORDER_COLUMNS)
    latest_df = last_per_key(changes_df, ["employee_id"], UPDATE_ORDER_COLUMNS)
    return latest_df.filter("is_deleted").select("employee_id")


def purge_erased(
    spark: SparkSession, updates_df: DataFrame, paths: Mapping[str, str]
) -> dict[str, PurgeResult]:
    """Purge the stores in ``paths``, a mapping of store type (a ``PURGED_STORES`` key) to path.

    Each store is replaced atomically before its previous versions are deleted, so an interrupted
    purge leaves every store readable and is safe to retry.
    """
    erased = checkpoint(get_erased_ids(updates_df))

    def purge_store(store_type: str) -> PurgeResult:
        open_store, remove_erased = PURGED_STORES[store_type]
        store = open_store(spark, paths[store_type])
        remaining_df, removed_count = remove_erased(store, erased)
        store.replace(remaining_df, store.current().label)
        result = PurgeResult(removed_count, store.remove_superseded())
        log.info("purged %s: %s", paths[store_type], result)
        return result

    return dict(zip(paths, map_concurrently(spark, purge_store, paths), strict=True))


def _purge_rows(table: Table, erased: DataFrame) -> tuple[DataFrame, int]:
    df = table.read()
    return exclude_ids(df, erased).select(df.columns), filter_by_ids(df, erased).count()


def _purge_nested_lists(
    lists: str, people: str, store: PeriodTable, erased: DataFrame
) -> tuple[DataFrame, int]:
    documents_df = store.read()
    key_columns = list(store.key)
    exploded_df = documents_df.select(
        *key_columns, explode(flatten(f"{lists}.{people}")).alias("person")
    )
    employee_ids_df = exploded_df.select(
        *key_columns, col("person.employeeId").alias("employee_id")
    )
    matched_df = checkpoint(filter_by_ids(employee_ids_df, erased))
    erased_by_document_df = matched_df.groupBy(*key_columns).agg(
        collect_set("employee_id").alias("leaving")
    )

    def should_keep(employee: Column) -> Column:
        return ~array_contains("leaving", employee["employeeId"]).eqNullSafe(True)

    filtered_lists = transform(
        lists,
        lambda group: group.withField(people, F.filter(group[people], should_keep)),
    )
    purged_df = documents_df.join(
        erased_by_document_df, key_columns, "left"
    ).withColumn(lists, filtered_lists)
    return purged_df.select(documents_df.columns), matched_df.count()


# Maps each store type to its (store factory, purge function) pair.
PURGED_STORES = {
    "employees": (Table, _purge_rows),
    "directory": (Table, _purge_rows),
    "performance": (
        performance_store,
        partial(_purge_nested_lists, "departmentTopPerformers", "topPerformers"),
    ),
    "attrition": (
        attrition_store,
        partial(
            _purge_nested_lists, "topRiskEmployeesByDepartment", "topRiskEmployees"
        ),
    ),
}
