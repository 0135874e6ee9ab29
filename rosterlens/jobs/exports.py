"""CSV exports for downstream systems: the employee table and the attrition predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from rosterlens.analytics.risk_lists import with_predictions
from rosterlens.schema import DOUBLE, EMPLOYEE_CSV_HEADERS, EMPLOYEES_SCHEMA, TEXT
from rosterlens.session import repartition_across_cores
from rosterlens.sources.csv_tables import TRUSTED, publish_csv, read_csv
from rosterlens.sources.store import Store
from rosterlens.sources.tables import EmployeeSource, load_employees

_EMPLOYEE_DETAIL_COLUMNS = (
    "employee_id",
    "full_name",
    "department",
    "job_role",
    "attrition",
)

# (name, data type, CSV header) of the prediction columns, which follow the employee details.
_PREDICTION_FIELDS = (
    ("predicted_attrition", TEXT, "PredictedAttrition"),
    ("attrition_probability", DOUBLE, "AttritionProbability"),
    ("risk_level", TEXT, "RiskLevel"),
    ("correct", BooleanType(), "Correct"),
)
PREDICTIONS = StructType(
    [EMPLOYEES_SCHEMA[name] for name in _EMPLOYEE_DETAIL_COLUMNS]
    + [StructField(name, data_type) for name, data_type, _ in _PREDICTION_FIELDS]
)
PREDICTION_TITLES = {
    name: EMPLOYEE_CSV_HEADERS[name] for name in _EMPLOYEE_DETAIL_COLUMNS
} | {name: header for name, _, header in _PREDICTION_FIELDS}


def export_employees(
    spark: SparkSession, source: EmployeeSource, path: str, in_place: bool = False
) -> str:
    """Replace the employee export at ``path`` via ``publish_csv`` and return its directory."""
    return publish_csv(
        repartition_across_cores(load_employees(spark, source)),
        path,
        EMPLOYEE_CSV_HEADERS,
        in_place,
    )


def export_predictions(scored_df: DataFrame, path: str, in_place: bool = False) -> str:
    """Replace the predictions export at ``path`` via ``publish_csv`` and return its directory."""
    predictions_df = with_predictions(scored_df).withColumnRenamed(
        "probability", "attrition_probability"
    )
    return publish_csv(predictions_df, path, PREDICTION_TITLES, in_place)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the predictions export at ``path``."""
    version_dir = Store(spark, path).current().data
    return read_csv(spark, version_dir, PREDICTIONS, PREDICTION_TITLES, TRUSTED)
