"""Batch and streaming readers for the input tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rosterlens.schema import (
    EMPLOYEE_COLUMNS,
    EMPLOYEES_SCHEMA,
    OUTSIDE_SCORES_SCHEMA,
    TABLE_SCHEMAS,
    require_columns,
)
from rosterlens.sources import files
from rosterlens.sources.csv_tables import CHECKED, LAYOUTS, TRUSTED, read_employee_csv
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import Table

# An employee DataFrame, or a location to read one from; see ``load_employees``.
EmployeeSource = DataFrame | str

CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` and enforce its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, TABLE_SCHEMAS[name].names, f"the table {name}")
    return _cast_to_schema(df, TABLE_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` with the given schema."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file name into a glob.
        path = re.sub("([^/]+)$", r"{\1}", path)
    # By default, Spark ignores a late file whose timestamp is a week older than the newest file's.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)


def resolve_format_and_path(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return a location's format (``parquet`` or one of the CSV ``LAYOUTS``) and its path.

    A prefix such as ``parquet:PATH`` or ``trusted-csv:PATH`` sets the format explicitly. Otherwise
    the path is treated as CSV if its name, or that of a file in it, contains ``.csv``. The match
    is case-insensitive and includes compressed files.
    """
    prefix, _, path = location.partition(":")
    if path and prefix in (*LAYOUTS, "parquet"):
        return prefix, path
    has_csv_name = ".csv" in location.rsplit("/", 1)[-1].lower()
    is_csv = has_csv_name or files.has_glob_match(spark, location, "*.[cC][sS][vV]*")
    return CHECKED if is_csv else "parquet", location


def load_employees(
    spark: SparkSession,
    source: EmployeeSource,
    columns: Sequence[str] = EMPLOYEE_COLUMNS,
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Load the given employee ``columns`` with their declared types; fail fast if any is missing.

    ``source`` is a DataFrame, ``table:NAME`` for a catalog table, CSV with a header, Parquet, or a
    table or export written by this library. See ``resolve_format_and_path`` for format prefixes.
    """
    df = source if isinstance(source, DataFrame) else _read_source(spark, str(source))
    require_columns(df, columns, "this job")
    selected = dict.fromkeys(
        [*columns, *(name for name in optional_columns if name in df.columns)]
    )
    return _cast_to_schema(df.select(*selected), EMPLOYEES_SCHEMA)


def load_scores(spark: SparkSession, location: str) -> DataFrame:
    """Load external attrition probabilities from Parquet or a ``table:NAME`` catalog table."""
    if location.startswith(CATALOG_PREFIX):
        scores = spark.table(location.removeprefix(CATALOG_PREFIX))
    else:
        scores = spark.read.parquet(location)
    require_columns(scores, OUTSIDE_SCORES_SCHEMA.names, "a table of scores")
    return _cast_to_schema(
        scores.select(OUTSIDE_SCORES_SCHEMA.names), OUTSIDE_SCORES_SCHEMA
    )


def _read_source(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    file_format, path = resolve_format_and_path(spark, location)
    store = Table(spark, path)
    employee_table = EmployeeTable(spark, path)
    if store.exists():
        version = store.current()
        return (
            store.read()
            if version.schema
            else read_employee_csv(spark, version.data, TRUSTED)
        )
    if employee_table.snapshot.exists():
        return employee_table.read()
    if file_format in LAYOUTS:
        return read_employee_csv(spark, path, file_format)
    return spark.read.parquet(path)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    casts = {
        field.name: col(field.name).cast(schema[field.name].dataType)
        for field in df.schema
        if field.name in schema.names and field.dataType != schema[field.name].dataType
    }
    return df.withColumns(casts) if casts else df
