"""Queries that ingest, merge and export employee data, and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlens.analytics.risk_lists import with_scores
from rosterlens.analytics.updates import apply_updates
from rosterlens.jobs.directory import refresh_directory
from rosterlens.jobs.exports import (
    PREDICTION_TITLES,
    PREDICTIONS,
    export_employees,
    export_predictions,
    read_predictions,
)
from rosterlens.jobs.ingest import ingest_employees, quarantine_rejects
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.risk import read_scored_employees
from rosterlens.schema import (
    DIRECTORY_COLUMNS,
    DOUBLE,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_TYPES,
    NUMERIC_FEATURES,
    TEXT_COLUMNS,
)
from rosterlens.session import map_concurrently, new_work_dir, run_concurrently
from rosterlens.sources.csv_tables import TRUSTED, read_csv, read_employee_csv
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import Table
from rosterlens.sources.tables import read_table


def _field_sql(name: str) -> str:
    return f"nullif(fields[{EMPLOYEE_COLUMNS.index(name) + 1}], '')"


def _cast_field_sql(name: str) -> str:
    return f"TRY_CAST({_field_sql(name)} AS {EMPLOYEE_TYPES[name].simpleString()})"


def _invalid_number_sql(name: str) -> str:
    pattern = "-?[0-9]+([.][0-9]+)?" if EMPLOYEE_TYPES[name] == DOUBLE else "-?[0-9]+"
    return f"""WHEN {_field_sql(name)} IS NOT NULL AND ({_cast_field_sql(name)} IS NULL
        OR NOT regexp_full_match({_field_sql(name)}, '{pattern}')) THEN '{name}'"""


def _export_column_sql(name: str) -> str:
    if name in TEXT_COLUMNS:
        return f"nullif({name}, '') AS {name}"
    return f"{sql.usable(name)} AS {name}" if EMPLOYEE_TYPES[name] == DOUBLE else name


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_VALIDATED_LINES_SQL = f"""
WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),){{31}}') AS well_formed,
        list_transform(
            regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM employee_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'EmployeeID,')
), checked AS (
    SELECT *, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in EMPLOYEE_COLUMNS)},
        CASE {" ".join(map(_invalid_number_sql, ("employee_id", *NUMERIC_FEATURES)))} END AS first_bad,
        CASE WHEN NOT well_formed THEN 'bad_shape' WHEN fields[1] = '' THEN 'missing_id'
            WHEN first_bad IS NOT NULL THEN 'bad_number' END AS fault
    FROM split
)
SELECT *, CASE WHEN fault = 'bad_number' THEN first_bad END AS bad_column, coalesce(fault,
    CASE WHEN line_id < max(line_id) OVER (PARTITION BY employee_id, fault) THEN 'superseded' END
) AS reason
FROM checked
"""


def employee_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines, quarantine rejected ones, and return the stored employee table."""
    work_dir = new_work_dir(spark, "ingest")
    lines = read_table(spark, data_dir, "employee_lines")
    ingest_employees(spark, lines, f"{work_dir}/employees", f"{work_dir}/quarantine")
    return Table(spark, f"{work_dir}/employees").read().drop("file_name", "line_no")


EMPLOYEE_CSV_INGEST_SQL = f"""
SELECT {", ".join(EMPLOYEE_COLUMNS)}, line_id FROM ({_VALIDATED_LINES_SQL}) WHERE reason IS NULL
"""


def employee_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected CSV lines and return the stored rows with their rejection reasons."""
    lines = read_table(spark, data_dir, "employee_lines")
    return quarantine_rejects(spark, lines, new_work_dir(spark, "quarantine")).read()


EMPLOYEE_CSV_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, reason, bad_column, line_text
FROM ({_VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def employee_directory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine-column employee directory and read it back."""
    path = new_work_dir(spark, "directory")
    refresh_directory(spark, read_table(spark, data_dir, "employees"), path)
    return Table(spark, path).read()


EMPLOYEE_DIRECTORY_REFRESH_SQL = f"SELECT {', '.join(DIRECTORY_COLUMNS)} FROM employees"


def employee_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the employee table, upsert the updated records, and return the merged table."""
    table = EmployeeTable(spark, new_work_dir(spark, "employees"))
    table.start_from(read_table(spark, data_dir, "employees").select(*EMPLOYEE_COLUMNS))
    table.merge(read_table(spark, data_dir, "employee_updates"))
    return table.read()


EMPLOYEE_UPDATES_MERGE_SQL = sql.CORRECTED_EMPLOYEES


def employee_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee table to CSV and read it back."""
    employees = read_table(spark, data_dir, "employees")
    files = export_employees(spark, employees, new_work_dir(spark, "export"))
    return read_employee_csv(spark, files, TRUSTED)


EMPLOYEE_CSV_EXPORT_SQL = (
    f"SELECT {', '.join(map(_export_column_sql, EMPLOYEE_COLUMNS))} FROM employees"
)


def attrition_predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export predictions based on the external scores and read them back."""
    path = new_work_dir(spark, "predictions")
    export_predictions(read_scored_employees(spark, data_dir), path)
    return read_predictions(spark, path)


ATTRITION_PREDICTIONS_EXPORT_SQL = f"""
SELECT employee_id,
    {", ".join(map(_export_column_sql, ("full_name", "department", "job_role", "attrition")))},
    CASE WHEN p > 5e-1 THEN 'Yes' ELSE 'No' END AS predicted_attrition, p AS attrition_probability,
    CASE WHEN p > 6e-1 THEN 'High' WHEN p > 3e-1 THEN 'Medium' WHEN p > 0 THEN 'Low' END
        AS risk_level,
    coalesce(attrition = predicted_attrition, false) AS correct
FROM ({sql.SCORED_EMPLOYEES})
"""


_REPUBLISHED_COLUMNS = (
    "employee_id",
    "full_name",
    "department",
    "job_role",
    "attrition",
)


def exports_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both exports, overwrite them in place with corrected data, and read them back."""
    export_dir = new_work_dir(spark, "exports")
    employees = read_table(spark, data_dir, "employees")
    scores = read_table(spark, data_dir, "outside_scores")

    def publish_exports(snapshot: DataFrame) -> None:
        scored = with_scores(snapshot, scores)
        run_concurrently(
            spark,
            lambda: export_employees(
                spark, snapshot, f"{export_dir}/employees", in_place=True
            ),
            lambda: export_predictions(
                scored, f"{export_dir}/predictions", in_place=True
            ),
        )

    def read_export(name: str) -> DataFrame:
        df = read_csv(
            spark, f"{export_dir}/{name}/*", PREDICTIONS, PREDICTION_TITLES, TRUSTED
        )
        return df.withColumn("export_name", lit(name))

    publish_exports(employees)
    publish_exports(
        apply_updates(employees, read_table(spark, data_dir, "employee_updates"))
    )
    exported_employees, predictions = map_concurrently(
        spark, read_export, ["employees", "predictions"]
    )
    projected = predictions.select(
        "export_name", *_REPUBLISHED_COLUMNS, "attrition_probability", "correct"
    )
    return projected.unionByName(
        exported_employees.select("export_name", *_REPUBLISHED_COLUMNS),
        allowMissingColumns=True,
    )


EXPORTS_REPUBLISH_SQL = f"""
WITH people AS (SELECT {", ".join(map(_export_column_sql, _REPUBLISHED_COLUMNS))} FROM ({sql.CORRECTED_EMPLOYEES}))
SELECT 'predictions' AS export_name, people.*, probability AS attrition_probability,
    coalesce(attrition = CASE WHEN probability > 5e-1 THEN 'Yes' ELSE 'No' END, false) AS correct
FROM people JOIN outside_scores USING (employee_id)
WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
UNION ALL SELECT 'employees', *, NULL, NULL FROM people
"""
