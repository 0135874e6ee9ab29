"""Tests for CSV ingestion and export. All malformed lines are synthetic test data."""

import gzip
import random
from itertools import cycle
from pathlib import Path

import pytest

from rosterlens.jobs.exports import export_employees
from rosterlens.jobs.ingest import IngestCounts, ingest_employees
from rosterlens.plans.loading import EMPLOYEE_CSV_EXPORT_SQL, employee_csv_export
from rosterlens.schema import MissingColumnsError
from rosterlens.sources.csv_records import read_csv_records
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import Table
from rosterlens.sources.tables import load_employees, read_table
from tests.builders import (
    CSV_HEADER,
    EDGE_CASE_TEXTS,
    csv_line,
    employee,
    make_df,
    make_line_rows,
    update,
)
from tests.comparison import assert_matches_sql, assert_same_rows, reference_csv_records


@pytest.fixture(params=["128m", "2k"], ids=["whole files", "in blocks"])
def any_block_size(request, configure):
    configure("spark.sql.files.maxPartitionBytes", request.param)


def ingest(spark, source, output_dir):
    counts = ingest_employees(
        spark, source, f"{output_dir}/table", f"{output_dir}/quarantine"
    )
    return counts, *(
        Table(spark, f"{output_dir}/{name}").read() for name in ("table", "quarantine")
    )


def test_every_line_is_skipped_invalid_superseded_or_loaded(spark, tmp_path):
    lines = [
        CSV_HEADER,
        csv_line(employee(1, age=20)),
        None,
        csv_line(employee("001", age=21, full_name='Ola "O", Jr')),
        csv_line(employee(1, base_pay="nan", team_size="many")),
        csv_line(employee(2, age=2**31)),
        csv_line(employee(None, age="forty")),
        csv_line(employee(3)) + ",",
        "",
    ]
    lines_df = make_df(spark, make_line_rows(lines), "employee_lines")
    counts, loaded_df, quarantine_df = ingest(spark, lines_df, tmp_path)
    assert counts == IngestCounts(skipped=3, invalid=4, superseded=1, loaded=1)
    expected = employee(1, age=21, full_name='Ola "O", Jr', line_id=4, line_no=4)
    assert [row.asDict() for row in loaded_df.collect()] == [
        expected | {"file_name": "staff.csv"}
    ]
    assert {
        row.line_no: (row.reason, row.bad_column) for row in quarantine_df.collect()
    } == {
        2: ("superseded", None),
        5: ("bad_number", "base_pay"),
        6: ("bad_number", "age"),
        7: ("missing_id", None),
        8: ("bad_shape", None),
    }


def test_record_splitting_handles_block_boundaries_and_unclosed_quotes(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    employees = [
        employee(n, full_name=text, job_role=text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    truncated = csv_line(employee(90, full_name="Cut, Off"))[:8]
    records = [CSV_HEADER, truncated, *map(csv_line, employees)]
    records += [truncated, "", csv_line(employee(91)), truncated]
    (tmp_path / "a.csv").write_bytes("\n".join(records).encode())
    (tmp_path / "b.csv").write_bytes(
        ("\r\n".join(records) + "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(records).encode()))

    actual = (
        read_csv_records(spark, str(tmp_path), width=31).orderBy("line_id").collect()
    )
    start_lines = [
        1 + sum(text.count("\n") + 1 for text in records[:i])
        for i in range(len(records))
    ]
    assert [
        (Path(row.file_name).name, row.line_no, row.line_text) for row in actual
    ] == [
        (name, start_line, text)
        for name in ("a.csv", "b.csv", "c.csv.gz")
        for start_line, text in zip(start_lines, records)
    ]


def test_export_can_be_reingested(spark, awkward_dir, tmp_path, nothing_fits_in_memory):
    extreme_values_df = make_df(
        spark, [employee(-99, base_pay=1.5e12, bonus_percent=2.5e-9)]
    )
    employees_df = read_table(spark, awkward_dir, "employees").union(extreme_values_df)
    export_path = export_employees(spark, employees_df, f"{tmp_path}/export")
    counts, loaded_df, _ = ingest(spark, export_path, tmp_path)
    assert (counts.invalid, counts.loaded) == (0, employees_df.count())
    assert_same_rows(
        loaded_df.select(employees_df.columns), load_employees(spark, export_path)
    )


def test_export_overwrites_previous_output_and_writes_header_per_file(
    spark, staff, tmp_path
):
    export_employees(spark, make_df(spark, [employee(-1)]), tmp_path)
    files = list(
        Path(export_employees(spark, staff.repartition(3), tmp_path)).glob("*.csv")
    )
    assert [file.read_text().partition("\n")[0] for file in files] == [CSV_HEADER] * 3
    assert_same_rows(
        load_employees(spark, tmp_path, ["employee_id"]), staff.select("employee_id")
    )


def test_export_round_trip_is_lossless(spark, awkward_dir, any_block_size):
    exported_df = employee_csv_export(spark, awkward_dir)
    assert_matches_sql(exported_df, awkward_dir, EMPLOYEE_CSV_EXPORT_SQL)


def test_rejects_files_with_mismatched_headers(spark, tmp_path, any_block_size):
    (tmp_path / "a.csv").write_text("EmployeeID,Age\n7,41\n")
    (tmp_path / "b.csv").write_text("Age,EmployeeID\n42,8\n")
    with pytest.raises(Exception, match="[ab].csv"):
        load_employees(spark, tmp_path, ["age"]).collect()


def test_csv_columns_are_matched_by_header(spark, tmp_path, any_block_size):
    path = tmp_path / "staff.csv"
    header = b"Age,Shoe,employee_id,FullName\r\n"
    path.write_bytes(header + b'41,9,7,"Two\r\nLines"\r\n,,8,\r\n,,9,Al\r\n')
    columns = ["employee_id", "age", "full_name"]
    assert sorted(load_employees(spark, path, columns).collect()) == [
        (7, 41, "Two\r\nLines"),
        (8, None, None),
        (9, None, "Al"),
    ]
    with pytest.raises(MissingColumnsError, match="gender, department"):
        load_employees(spark, path, ["age", "gender", "department"])


def test_invalid_value_in_trusted_csv_raises_on_read(spark, tmp_path, any_block_size):
    (tmp_path / "staff.csv").write_text("EmployeeID,Age\n7,forty\n")
    employees_df = load_employees(spark, tmp_path, ["employee_id", "age"])
    assert employees_df.select("employee_id").collect() == [(7,)]
    with pytest.raises(Exception, match="staff.csv has a bad value for age in line 2"):
        employees_df.collect()


def test_reads_files_with_mixed_line_endings_and_filename_case(spark, tmp_path):
    (tmp_path / "A.CSV").write_bytes(b"EmployeeID,Age\n7,41\n8,42\r\n")
    (tmp_path / "B.Csv").write_bytes(b"EmployeeID,Age\r\n9,43\r\n")
    assert sorted(load_employees(spark, tmp_path, ["age"]).collect()) == [
        (41,),
        (42,),
        (43,),
    ]


def test_format_prefix_selects_csv_reader(spark, tmp_path):
    (tmp_path / "staff.txt").write_text("EmployeeID,Age\n7,41\n8\n")
    with pytest.raises(Exception, match="a malformed record in line 3"):
        load_employees(spark, f"csv:{tmp_path}", ["age"]).collect()


def test_20_000_line_record_round_trips_through_load_and_ingest(
    spark, tmp_path, configure
):
    notes = "note\n" * 10_000 + csv_line(employee(777)) + "\r\nmore" * 10_000
    employees_df = make_df(spark, [employee(1, full_name=notes), employee(2)]).coalesce(
        1
    )
    export_path = export_employees(spark, employees_df, f"{tmp_path}/export")
    configure("spark.sql.files.maxPartitionBytes", "16k")
    for location in (export_path, f"trusted-csv:{export_path}"):
        assert_same_rows(load_employees(spark, location), employees_df)
    counts, loaded_df, _ = ingest(spark, export_path, tmp_path)
    assert counts == IngestCounts(skipped=1, invalid=0, superseded=0, loaded=2)
    assert_same_rows(loaded_df.select(employees_df.columns), employees_df)


@pytest.mark.parametrize(
    "layout, ends",
    [("trusted-csv", ["\n"]), ("trusted-csv", ["\r\n"]), ("line-csv", ["\n", "\r\n"])],
)
def test_declared_layouts_match_validated_csv_reader(
    spark, tmp_path, configure, layout, ends
):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    texts = [*EDGE_CASE_TEXTS, "ends\r", "\r\n"]
    texts = [
        text
        for text in texts
        if layout == "trusted-csv" or not {"\r", "\n"} & set(text)
    ]
    employees = [
        employee(n, full_name=t, termination_month_year=t) for n, t in enumerate(texts)
    ]
    records = [CSV_HEADER, *map(csv_line, employees)]
    csv_a, csv_b = (
        "".join(map(str.__add__, records, cycle(endings)))
        for endings in (ends, ends[::-1])
    )
    (tmp_path / "a.csv").write_bytes(csv_a.rstrip("\r\n").encode())
    (tmp_path / "b.csv").write_bytes(csv_b.encode("utf-8-sig"))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(csv_a.encode()))
    declared_df, validated_df = (
        load_employees(spark, f"{fmt}:{tmp_path}") for fmt in (layout, "csv")
    )
    assert_same_rows(declared_df, validated_df)
    assert_same_rows(
        declared_df.select("manager_id"), validated_df.select("manager_id")
    )


@pytest.mark.parametrize("layout", ["trusted-csv", "line-csv"])
def test_declared_layouts_use_direct_scan_with_column_pruning(
    spark, tmp_path, capsys, layout
):
    (tmp_path / "staff.csv").write_text("EmployeeID,Age,Department\n7,forty,Sales\n")
    employees_df = load_employees(spark, f"{layout}:{tmp_path}", ["age", "department"])
    employees_df.select("department").explain("formatted")
    assert "ReadSchema: struct<Department:string>" in capsys.readouterr().out
    assert employees_df.select("department").collect() == [("Sales",)]
    with pytest.raises(Exception, match="staff.csv has a bad value for age"):
        employees_df.collect()
    (tmp_path / "other.csv").write_text("EmployeeID,Department,Age\n8,Sales,41\n")
    with pytest.raises(Exception, match="(staff|other).csv"):
        load_employees(spark, f"{layout}:{tmp_path}", ["department"]).collect()


def test_random_quoting_matches_sequential_parser(
    spark, tmp_path, nothing_fits_in_memory
):
    rng = random.Random(5)
    fragments = ['"', '"', ",", ",", "a", "\n", "\n", "\r\n", "\r", ',"\n']
    texts = ["".join(rng.choices(fragments, k=400)) for _ in range(12)] + [
        ',"\n' * 9,
        "a,b\r",
        "",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i:02d}.csv").write_bytes(text.encode())
    actual = (
        read_csv_records(spark, str(tmp_path), width=2).orderBy("line_id").collect()
    )
    assert [
        (int(Path(row.file_name).stem), row.line_no, row.line_text) for row in actual
    ] == [
        (i, *record)
        for i, text in enumerate(texts)
        for record in reference_csv_records(text, 2)
    ]


def test_loads_employees_from_catalog_and_merged_table(spark, tmp_path):
    employees_df = make_df(spark, [employee(1), employee(2)])
    employees_df.createOrReplaceTempView("people")
    assert_same_rows(load_employees(spark, "table:people"), employees_df)
    table = EmployeeTable(spark, tmp_path)
    table.start_from(employees_df)
    table.merge(make_df(spark, [update(1, 2, 0, is_deleted=True)], "employee_updates"))
    assert_same_rows(
        load_employees(spark, tmp_path), employees_df.filter("employee_id = 1")
    )
