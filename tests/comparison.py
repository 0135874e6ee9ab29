"""Helpers for comparing DataFrames with reference SQL results from DuckDB."""

import math
import re
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterlens.plans.catalogue import all_queries, sql_definition
from rosterlens.schema import TABLE_SCHEMAS


def assert_matches_definition(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    """Assert that the named catalogue query returns the same result as its SQL definition."""
    query = all_queries()[query_name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql_definition(query))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match ``sql``, ignoring row order and float rounding."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that both DataFrames contain the same rows, ignoring order."""
    assert actual_df.columns == expected_df.columns
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected_df.toArrow())
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"


def reference_csv_records(text: str, width: int) -> Iterator[tuple[int, str]]:
    """Parse CSV sequentially, yielding each record's starting line number and text."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?:(?!\r\n)[^",\n])*)'
    record_pattern = re.compile(
        rf"({field_pattern}(?:,{field_pattern}){{{width - 1}}}|[^\n]*?)(?:\r?\n|\Z)"
    )
    offset, line_no = 0, 1
    while offset < len(text):
        match = record_pattern.match(text, offset)
        yield line_no, match[1]
        offset = match.end()
        line_no = line_no + match[0].count("\n")


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list of {kind.value_type}"
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in table.to_pydict().values()
    ]
    non_float_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: repr([row[i] for i in non_float_indices]),
    )


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, list) and isinstance(wanted, list):
        return len(value) == len(wanted) and all(map(_is_close, value, wanted))
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
