"""Ingest raw employee CSV exports: load valid records to a typed table and quarantine the rest."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, get, size, when

from rosterlens.functions import csv_text
from rosterlens.functions.literals import constant
from rosterlens.operators.lookup import join_lookup
from rosterlens.schema import (
    BIGINT,
    DOUBLE,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_LINES_SCHEMA,
    EMPLOYEE_CSV_HEADERS,
    EMPLOYEE_TYPES,
    INT,
    TEXT,
    require_columns,
)
from rosterlens.session import checkpoint, repartition_across_cores, run_concurrently
from rosterlens.sources.csv_records import read_csv_records
from rosterlens.sources.store import Table
from rosterlens.sources.tables import resolve_format_and_path

log = logging.getLogger(__name__)

LOADED_COLUMNS = (*EMPLOYEE_COLUMNS, "line_id", "file_name", "line_no")
QUARANTINE_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "reason",
    "bad_column",
    "line_text",
)

_HEADER_START = EMPLOYEE_CSV_HEADERS["employee_id"] + ","

# Patterns for numbers with too few digits to overflow their data type.
_SAFE_NUMERIC_PATTERNS = {
    INT: "-?[0-9]{1,9}+",
    BIGINT: "-?[0-9]{1,18}+",
    DOUBLE: csv_text.DECIMAL,
}
_FAST_PATH_PATTERN = csv_text.record_pattern(
    map(_SAFE_NUMERIC_PATTERNS.get, EMPLOYEE_TYPES.values())
)


@dataclass(frozen=True)
class IngestCounts:
    """Line counts by ingestion outcome. Each line is counted exactly once."""

    skipped: int
    invalid: int
    superseded: int
    loaded: int


def load_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load raw lines from a DataFrame, CSV files, a CSV directory or a Parquet table."""
    if isinstance(source, DataFrame):
        lines_df = source
    else:
        file_format, path = resolve_format_and_path(spark, str(source))
        if file_format != "parquet":
            return read_csv_records(spark, path, len(EMPLOYEE_COLUMNS))
        lines_df = spark.read.parquet(path)
    require_columns(lines_df, EMPLOYEE_LINES_SCHEMA.names, "loading CSV lines")
    return lines_df


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line independently and add typed employee columns for valid lines.

    ``skipped`` flags headers and blank lines. Any other line is valid unless it has a rejection
    ``reason``: bad_shape, missing_id or bad_number. For bad_number, ``bad_column`` names the first
    invalid column.
    """
    line_text = col("line_text")
    id_field = get("fields", 0)
    is_skipped = (
        line_text.isNull() | (line_text == "") | line_text.startswith(_HEADER_START)
    )
    is_well_formed = size("fields").eqNullSafe(len(EMPLOYEE_COLUMNS))
    # Fast path: one regex validates almost every line; only the rest need per-field numeric checks.
    needs_numeric_check = (
        is_well_formed
        & (id_field != "")
        & ~csv_text.is_full_match(line_text, _FAST_PATH_PATTERN)
    )
    reason = (
        when(col("skipped"), None)
        .when(~is_well_formed, "bad_shape")
        .when(id_field == "", "missing_id")
        .when(col("bad_column").isNotNull(), "bad_number")
    )
    return (
        repartition_across_cores(lines_df)
        .withColumn("skipped", is_skipped)
        .withColumn("fields", when(~col("skipped"), csv_text.split_fields(line_text)))
        .withColumns(
            {
                **_cast_fields(),
                "bad_column": when(
                    needs_numeric_check, _first_invalid_numeric_column()
                ),
            }
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def is_accepted() -> Column:
    """Check whether a validated line is neither skipped nor rejected."""
    return ~col("skipped") & col("reason").isNull()


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed records with their lineage columns."""
    return validated_df.filter(is_accepted()).select(*LOADED_COLUMNS)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected lines with their source location and reason, for the sender to review."""
    return validated_df.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def validate_delivery(lines_df: DataFrame) -> DataFrame:
    """Run ``validate_lines`` and reject all but each employee's last valid line as superseded.

    Lines are parsed once, and the deduplication lookup contains only duplicated employee IDs.
    """
    validated_df = checkpoint(validate_lines(lines_df))
    duplicate_ids_df = (
        validated_df.filter(is_accepted())
        .groupBy("employee_id")
        .agg(F.max("line_id").alias("last_line_id"), count("*").alias("times_sent"))
        .filter(col("times_sent") > 1)
        .drop("times_sent")
    )
    superseded_reason = when(col("line_id") < col("last_line_id"), "superseded")
    return (
        join_lookup(
            validated_df,
            checkpoint(duplicate_ids_df),
            "employee_id",
            spread_by="line_id",
        )
        .withColumn("reason", coalesce("reason", superseded_reason))
        .drop("last_line_id")
    )


def quarantine_rejects(
    spark: SparkSession, source: DataFrame | str, quarantine_path: str
) -> Table:
    """Validate an input batch and quarantine its rejected lines, without loading any records."""
    quarantine = Table(spark, quarantine_path)
    quarantine.replace(rejected_lines(validate_delivery(load_lines(spark, source))))
    return quarantine


def ingest_employees(
    spark: SparkSession,
    source: DataFrame | str,
    table_path: str,
    quarantine_path: str,
    label: str | None = None,
) -> IngestCounts:
    """Ingest an input batch, replacing the quarantine table first and then the employee table."""
    validated_df = validate_delivery(load_lines(spark, source))
    reason = col("reason")
    outcome_conditions = (
        col("skipped"),
        reason != "superseded",
        reason == "superseded",
        is_accepted(),
    )
    counts, _ = run_concurrently(
        spark,
        lambda: IngestCounts(
            *validated_df.agg(*map(count_if, outcome_conditions)).first()
        ),
        lambda: Table(spark, quarantine_path).replace(
            rejected_lines(validated_df), label
        ),
    )
    Table(spark, table_path).replace(accepted_records(validated_df), label)
    log.info("loaded %s: %s", table_path, counts)
    return counts


def _cast_fields() -> dict[str, Column]:
    return {
        name: expr(
            f"try_cast(nullif(get(fields, {position}), '') AS {data_type.simpleString()})"
        )
        for position, (name, data_type) in enumerate(EMPLOYEE_TYPES.items())
    }


def _first_invalid_numeric_column() -> Column:
    def is_invalid(spec: Column) -> Column:
        field = get("fields", spec["position"])
        data_type = spec["kind"]
        parsed_integer = when(data_type == "int", field.try_cast("int")).otherwise(
            field.try_cast("bigint")
        )
        is_integer = (
            csv_text.is_full_match(field, csv_text.INTEGER) & parsed_integer.isNotNull()
        )
        is_decimal = csv_text.is_full_match(field, csv_text.DECIMAL)
        return (field != "") & ~when(data_type == "double", is_decimal).otherwise(
            is_integer
        )

    numeric_specs = [
        {"name": name, "position": position, "kind": data_type.simpleString()}
        for position, (name, data_type) in enumerate(EMPLOYEE_TYPES.items())
        if data_type != TEXT
    ]
    specs_literal = constant(
        numeric_specs, "array<struct<name:string, position:int, kind:string>>"
    )
    return get(F.filter(specs_literal, is_invalid), 0)["name"]
