"""Tests for purging erased employees from stores. All employee data is synthetic."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from rosterlens.jobs.attrition import attrition_store, publish_attrition, risk_list_rows
from rosterlens.jobs.directory import refresh_directory
from rosterlens.jobs.erasure import PURGED_STORES, PurgeResult, purge_erased
from rosterlens.jobs.performance import (
    performance_rows,
    performance_store,
    publish_performance,
)
from rosterlens.sources import files
from rosterlens.sources.store import Table
from tests.builders import employee, make_df, update

EMPLOYEE_ROWS = [employee(1), employee(2, full_name="Gone Forgood"), employee(3)]
UPDATES = [
    update(1, 2, 0),
    update(2, 2, 1, is_deleted=True),
    update(3, 3, 0, is_deleted=True),
    update(4, 3, 0),
    update(5, 99, 0, is_deleted=True),
]


def find_files_containing(directory, text):
    parquet_files = directory.rglob("*.parquet")
    return [
        file for file in parquet_files if text in str(pq.read_table(file).to_pylist())
    ]


def test_purge_retry_removes_erased_employee_from_all_files(spark, tmp_path):
    employees_df = make_df(spark, EMPLOYEE_ROWS)
    updates_df = make_df(spark, UPDATES, "employee_updates")
    scores_df = employees_df.selectExpr("employee_id", "0.5D AS probability")
    paths = {store: f"{tmp_path}/{store}" for store in PURGED_STORES}
    Table(spark, paths["employees"]).replace(employees_df)
    for period in ("2025-01", "2025-02"):
        refresh_directory(spark, employees_df, paths["directory"])
        publish_performance(spark, employees_df, paths["performance"], period)
    publish_attrition(spark, employees_df, scores_df, paths["attrition"], "2025-02")

    failing_write = mock.patch.object(
        files, "write_json_atomically", side_effect=OSError("stopped")
    )
    with failing_write, pytest.raises(OSError):
        purge_erased(spark, updates_df, paths)
    assert Table(spark, paths["directory"]).read().count() == 3
    results = purge_erased(spark, updates_df, paths)
    assert list(results.values()) == [
        PurgeResult(removed, []) for removed in (1, 1, 2, 1)
    ]
    assert find_files_containing(tmp_path, "Ansa Verlo") and not find_files_containing(
        tmp_path, "Gone Forgood"
    )
    assert {
        result.removed for result in purge_erased(spark, updates_df, paths).values()
    } == {0}

    report_df = attrition_store(spark, paths["attrition"]).read()
    assert report_df.first().overallMetrics.totalEmployees == 3
    performance_df = performance_rows(
        performance_store(spark, paths["performance"]).read()
    )
    for ranked_df in (risk_list_rows(report_df), performance_df):
        assert set(ranked_df.select("rank", "employee_id").collect()) == {
            (1, 1),
            (3, 3),
        }


def test_purge_reports_and_retains_versions_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    refresh_directory(spark, make_df(spark, EMPLOYEE_ROWS), tmp_path)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    updates_df = make_df(spark, UPDATES, "employee_updates")
    results = purge_erased(spark, updates_df, {"directory": tmp_path})
    assert results == {"directory": PurgeResult(1, [f"{tmp_path}/v000001/data"])}
