"""Tests for export output as read by downstream consumers that don't use this library."""

import csv

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rosterlens.jobs.exports import export_employees, export_predictions
from rosterlens.sources import files
from rosterlens.sources.csv_tables import ExportExistsError
from tests.builders import employee, make_df


@pytest.fixture(params=["employees", "predictions"])
def export(request, spark, tmp_path):
    def run_export(ids, **options):
        employees_df = make_df(spark, map(employee, ids)).repartition(1)
        name_col = when(col("employee_id") > 0, "Ansa").otherwise(
            raise_error("disk on fire")
        )
        employees_df = employees_df.withColumns(
            {"full_name": name_col, "probability": lit(0.25)}
        )
        if request.param == "employees":
            return export_employees(spark, employees_df, tmp_path / "out", **options)
        return export_predictions(employees_df, tmp_path / "out", **options)

    return run_export


def read_exported_ids(directory):
    rows = [
        row
        for file in directory.rglob("*.csv")
        for row in csv.DictReader(file.open(newline=""))
    ]
    return sorted(int(row["EmployeeID"]) for row in rows)


def test_current_pointer_references_last_successful_export(export, tmp_path):
    export([1, 2])
    export([2, 3])
    with pytest.raises(Exception, match="disk on fire"):
        export([4, -1])
    current_version = (tmp_path / "out" / "_CURRENT").read_text().strip()
    assert read_exported_ids(tmp_path / "out" / current_version) == [2, 3]


def test_export_does_not_overwrite_unmanaged_file_at_pointer_path(export, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "_CURRENT").write_text("not ours")
    with pytest.raises(FileExistsError):
        export([1])
    assert (tmp_path / "out" / "_CURRENT").read_text() == "not ours"


def test_in_place_export_keeps_only_last_successful_export(
    export, tmp_path, monkeypatch
):
    export([1, 2], in_place=True)
    (tmp_path / "out" / "read me.txt").write_text("not ours")
    export([2, 3], in_place=True)
    with pytest.raises(Exception, match="disk on fire"):
        export([4, -1], in_place=True)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    with pytest.raises(ExportExistsError, match="out/export-"):
        export([5], in_place=True)
    assert read_exported_ids(tmp_path / "out") == [2, 3]
    assert (tmp_path / "out" / "read me.txt").exists()
