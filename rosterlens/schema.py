"""Input table schemas and the column groups derived from them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()

# Employee table fields in column order: (column name, data type, CSV export header).
_EMPLOYEE_FIELDS = (
    ("employee_id", BIGINT, "EmployeeID"),
    ("full_name", TEXT, "FullName"),
    ("age", INT, "Age"),
    ("gender", TEXT, "Gender"),
    ("marital_status", TEXT, "MaritalStatus"),
    ("attrition", TEXT, "Attrition"),
    ("base_pay", DOUBLE, "BasePay"),
    ("department", TEXT, "Department"),
    ("team_size", INT, "TeamSize"),
    ("contract_type", TEXT, "ContractType"),
    ("distance_from_home_km", INT, "DistanceFromHome_km"),
    ("highest_education_level", TEXT, "HighestEducationLevel"),
    ("education_field", TEXT, "EducationField"),
    ("job_role", TEXT, "JobRole"),
    ("no_of_companies_worked", INT, "NoOfCompaniesWorked"),
    ("work_experience_years", INT, "WorkExperienceYears"),
    ("overtime_done", TEXT, "OvertimeDone"),
    ("leaves_taken_last_year", INT, "LeavesTakenLastYear"),
    ("avg_hours_worked_per_month", DOUBLE, "AvgHoursWorkedPerMonth"),
    ("percent_salary_hike", DOUBLE, "PercentSalaryHike"),
    ("bonus_percent", DOUBLE, "BonusPercent"),
    ("engagement_score", DOUBLE, "EngagementScore"),
    ("performance_rating", DOUBLE, "PerformanceRating"),
    ("count_courses_done_last_year", INT, "CountCoursesDoneLastYear"),
    ("years_at_company", INT, "YearsAtCompany"),
    ("years_in_current_role", INT, "YearsInCurrentRole"),
    ("years_since_last_promotion", INT, "YearsSinceLastPromotion"),
    ("years_with_current_manager", INT, "YearsWithCurrentManager"),
    ("manager_id", TEXT, "ManagerID"),
    ("joining_month_year", TEXT, "JoiningMonthYear"),
    ("termination_month_year", TEXT, "TerminationMonthYear"),
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


EMPLOYEE_TYPES = {name: data_type for name, data_type, _ in _EMPLOYEE_FIELDS}
EMPLOYEE_CSV_HEADERS = {name: header for name, _, header in _EMPLOYEE_FIELDS}
EMPLOYEE_COLUMNS = tuple(EMPLOYEE_TYPES)
MONTH_COLUMNS = ("joining_month_year", "termination_month_year")
TEXT_COLUMNS = tuple(name for name in EMPLOYEE_COLUMNS if EMPLOYEE_TYPES[name] == TEXT)
DIRECTORY_COLUMNS = (
    "employee_id",
    "full_name",
    "age",
    "gender",
    "department",
    "job_role",
    *MONTH_COLUMNS,
    "attrition",
)

# Exclude identifiers and columns that would cause target leakage from the model features.
_NON_FEATURE_COLUMNS = ("employee_id", "full_name", "attrition", *MONTH_COLUMNS)
RAW_FEATURES = tuple(
    name for name in EMPLOYEE_COLUMNS if name not in _NON_FEATURE_COLUMNS
)
TEXT_FEATURES = tuple(name for name in RAW_FEATURES if name in TEXT_COLUMNS)
NUMERIC_FEATURES = tuple(name for name in RAW_FEATURES if name not in TEXT_COLUMNS)

EMPLOYEES_SCHEMA = _build_schema(**EMPLOYEE_TYPES)
NEW_JOINERS_SCHEMA = StructType(
    [
        field
        for field in EMPLOYEES_SCHEMA
        if field.name not in ("attrition", "termination_month_year")
    ]
)
EMPLOYEE_UPDATES_SCHEMA = _build_schema(
    update_id=BIGINT,
    changed_at=TimestampType(),
    received_at=TimestampType(),
    is_deleted=BooleanType(),
    **EMPLOYEE_TYPES,
)
EMPLOYEE_LINES_SCHEMA = _build_schema(
    line_id=BIGINT, file_name=TEXT, line_no=INT, line_text=TEXT
)
OUTSIDE_SCORES_SCHEMA = _build_schema(employee_id=BIGINT, probability=DOUBLE)
MANAGER_OFFSETS_SCHEMA = _build_schema(manager_id=TEXT, risk_offset=DOUBLE)

# Sort key that determines the latest update per employee, regardless of arrival order.
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")

TABLE_SCHEMAS = {
    "employees": EMPLOYEES_SCHEMA,
    "new_joiners": NEW_JOINERS_SCHEMA,
    "employee_updates": EMPLOYEE_UPDATES_SCHEMA,
    "employee_lines": EMPLOYEE_LINES_SCHEMA,
    "outside_scores": OUTSIDE_SCORES_SCHEMA,
    "manager_offsets": MANAGER_OFFSETS_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], purpose: str
) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{purpose} needs the missing column(s): {', '.join(missing)}"
        )
