"""Read and write tables losslessly as CSV with a header and RFC 4180 quoting."""

import csv
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import DataType, StructField, StructType

from rosterlens.functions.arithmetic import finite
from rosterlens.functions.csv_text import plain_decimal, split_fields
from rosterlens.schema import DOUBLE, EMPLOYEE_CSV_HEADERS, EMPLOYEES_SCHEMA, TEXT
from rosterlens.sources import files
from rosterlens.sources.csv_records import read_csv_records
from rosterlens.sources.store import Store

# One-line file stored next to an export's versions, holding the current version's relative path.
POINTER_FILE = "_CURRENT"

# The caller's guarantees about the CSV files. These alone select the reader; file size does not.
# - csv: no guarantees. Records are strictly validated and errors report the line number, at the
#   cost of copying the data.
# - trusted-csv: well-formed with consistent record terminators, as in this library's exports.
#   Files are scanned directly, each in one task, and only the columns in use are cast.
# - line-csv: well-formed with no line breaks inside fields. Files are also scanned directly, but
#   line endings may be mixed and large files are split across tasks.
CHECKED, TRUSTED, ONE_LINE_EACH = LAYOUTS = ("csv", "trusted-csv", "line-csv")

_EXPORT_VERSION_PREFIX = "export-"

# The records, a SQL expression for each field, and a SQL template for errors with their location.
_ParsedFields = tuple[DataFrame, list[str], str]


class ExportExistsError(FileExistsError):
    """The in-place target contains a previous run's export, which the library will not delete."""


def publish_csv(
    df: DataFrame, path: str, column_headers: Mapping[str, str], in_place: bool = False
) -> str:
    """Replace the export at ``path``, and return the folder that holds the new files.

    ``titles`` maps the columns to write, in order, to their headers, which every file repeats.
    Null, empty text, NaN and infinities all become empty fields. If writing fails, the earlier
    export stays as it was.

    Exports are kept as versions, and ``POINTER_FILE`` names the current one. ``in_place`` serves
    readers that simply take every CSV file beneath ``path``: the replaced files are removed. The
    library removes only what the same run wrote, so it refuses to replace an earlier run's files.
    """
    if in_place:
        return _publish_in_place(df, str(path).rstrip("/"), column_headers)
    store = Store(df.sparkSession, path)
    pointer_path = f"{store.path}/{POINTER_FILE}"
    if files.exists(store.spark, pointer_path) and not store.exists():
        raise FileExistsError(f"{pointer_path} does not belong to an export")
    with store.publish() as output_dir:
        _write(df, output_dir, column_headers)
    relative_path = output_dir.removeprefix(f"{store.path}/")
    files.write_text(store.spark, pointer_path, f"{relative_path}\n", update=True)
    return output_dir


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column_headers: Mapping[str, str],
    layout: str = CHECKED,
) -> DataFrame:
    """Read CSV files with the types in ``schema``, matching columns by header or column name.

    ``layout`` is one of ``LAYOUTS``. Empty fields are read as null. A header mismatch, or a value
    of the wrong type in a column that is used, fails the read with an error naming the file.
    """
    first_line = _read_first_line(spark, path)
    header = next(csv.reader([first_line])) or list(column_headers.values())
    if layout == CHECKED:
        df, field_exprs, error_template = _read_validated_fields(spark, path, header)
    else:
        multiline_options = {
            "multiLine": True,
            "lineSep": "\r\n" if first_line.endswith("\r") else "\n",
        }
        options = {TRUSTED: multiline_options, ONE_LINE_EACH: {}}[layout]
        df, field_exprs, error_template = _read_native_csv_fields(
            spark, path, header, options
        )
    header_to_name = {label: name for name, label in column_headers.items()}
    dtypes = {field.name: field.dataType for field in schema}
    columns = zip(
        field_exprs, (header_to_name.get(label, label) for label in header), strict=True
    )
    return df.selectExpr(
        [
            _cast_field_sql(expr, name, dtypes.get(name, TEXT), error_template)
            for expr, name in columns
        ]
    )


def read_employee_csv(
    spark: SparkSession, path: str, layout: str = CHECKED
) -> DataFrame:
    """Read employee CSV files with the declared schema."""
    return read_csv(spark, path, EMPLOYEES_SCHEMA, EMPLOYEE_CSV_HEADERS, layout)


def _read_validated_fields(
    spark: SparkSession, path: str, header: list[str]
) -> _ParsedFields:
    text, fields = col("line_text"), col("fields")
    error_template = "file_name || ' has ' || {} || ' in line ' || line_no"
    is_data_row = (
        when(col("line_no") > 1, text != "")
        .when(split_fields(text) == lit(header), False)
        .otherwise(F.expr(_raise_error_sql("another header", error_template)))
    )
    records = read_csv_records(spark, path, len(header)).filter(is_data_row)
    is_valid = size(fields) == len(header)
    error_sql = _raise_error_sql("a malformed record", error_template)
    parsed = records.withColumn("fields", split_fields(text)).withColumn(
        "fields", when(is_valid, fields).otherwise(F.expr(error_sql))
    )
    return parsed, [f"fields[{i}]" for i in range(len(header))], error_template


def _read_native_csv_fields(
    spark: SparkSession, path: str, header: list[str], options: dict
) -> _ParsedFields:
    string_schema = StructType([StructField(label, TEXT) for label in header])
    df = spark.read.csv(
        path,
        string_schema,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        **options,
    )
    return (
        df,
        list(map(_quote_identifier, header)),
        "_metadata.file_path || ' has ' || {}",
    )


def _write(df: DataFrame, output_dir: str, column_headers: Mapping[str, str]) -> None:
    def format_column(name: str) -> Column:
        is_double = df.schema[name].dataType == DOUBLE
        return (plain_decimal(finite(name)) if is_double else col(name)).alias(
            column_headers[name]
        )

    df.select(*map(format_column, column_headers)).write.csv(
        output_dir,
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _publish_in_place(
    df: DataFrame, path: str, column_headers: Mapping[str, str]
) -> str:
    spark = df.sparkSession
    name = f"{_EXPORT_VERSION_PREFIX}{uuid.uuid4().hex}"
    versions = files.matching_names(
        spark, path, _EXPORT_VERSION_PREFIX + "[0-9a-f]" * 32
    )
    old_dirs = [f"{path}/{version}" for version in versions]
    if unowned_dirs := [old_dir for old_dir in old_dirs if not files.is_own(old_dir)]:
        raise ExportExistsError(
            f"first remove the earlier export in {', '.join(unowned_dirs)}"
        )
    # Write to a sibling staging directory and then rename it, so readers never see partial files.
    staging_dir = f"{path}.{name}.pending"
    output_dir = files.allocate_dir(spark, path, name)
    _write(df, staging_dir, column_headers)
    files.commit_path(spark, staging_dir, output_dir)
    for old_dir in old_dirs:
        files.remove_owned_dir(spark, old_dir)
    return output_dir


def _read_first_line(spark: SparkSession, path: str) -> str:
    lines = spark.read.text(path, lineSep="\n")
    first_row = (
        lines.filter(col("_metadata.file_block_start") == 0).select("value").first()
    )
    return first_row.value if first_row else ""


def _cast_field_sql(
    field_expr: str, name: str, kind: DataType, error_template: str
) -> str:
    value_sql = f"nullif({field_expr}, '')"
    if kind != TEXT:
        error_sql = f"if({value_sql} IS NULL, NULL, {_raise_error_sql(f'a bad value for {name}', error_template)})"
        value_sql = (
            f"coalesce(try_cast({value_sql} AS {kind.simpleString()}), {error_sql})"
        )
    return f"{value_sql} AS {_quote_identifier(name)}"


def _raise_error_sql(reason: str, error_template: str) -> str:
    return f"raise_error({error_template.format(repr(reason))})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
