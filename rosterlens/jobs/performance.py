"""The monthly performance documents: each department's top performers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, explode, flatten, struct

from rosterlens.analytics.performance import top_performers, top_performers_by_month
from rosterlens.jobs.documents import build_struct, flatten_struct, collect_sorted_list
from rosterlens.schema import MONTH_COLUMNS
from rosterlens.sources.store import PeriodTable
from rosterlens.sources.tables import EmployeeSource, load_employees

_REQUIRED_COLUMNS = (
    "employee_id",
    "full_name",
    "attrition",
    "department",
    "job_role",
    "overtime_done",
    "avg_hours_worked_per_month",
    "percent_salary_hike",
    "bonus_percent",
    "engagement_score",
    "performance_rating",
    "count_courses_done_last_year",
    "years_at_company",
    *MONTH_COLUMNS,
)

# Maps each field of a top performer struct to its source column.
_PERFORMER_FIELDS = {
    "rank": "rank",
    "employeeId": "employee_id",
    "fullName": "full_name",
    "jobRole": "job_role",
    "department": "department",
    "overallScore": "overall_score",
    "performanceTier": "performance_tier",
}


def performance_store(spark: SparkSession, path: str) -> PeriodTable:
    """Return the table of performance documents, keyed by period."""
    return PeriodTable(spark, path, "period")


def performance_documents(rankings_df: DataFrame) -> DataFrame:
    """Build one document per ranked period, with top performers nested by department."""
    by_department_df = rankings_df.groupBy("period", "department").agg(
        collect_sorted_list("rank", build_struct(_PERFORMER_FIELDS)).alias(
            "topPerformers"
        )
    )
    departments = collect_sorted_list(
        "department", struct("department", "topPerformers")
    )
    return by_department_df.groupBy("period").agg(
        current_timestamp().alias("timestamp"),
        departments.alias("departmentTopPerformers"),
    )


def publish_performance(
    spark: SparkSession,
    source: EmployeeSource,
    path: str,
    period: str,
    limit: int = 10,
    label: str | None = None,
) -> PeriodTable:
    """Upsert the document for ``period``. No document is produced if no employees qualify."""
    store = performance_store(spark, path)
    rankings_df = top_performers(
        load_employees(spark, source, _REQUIRED_COLUMNS), period, limit
    )
    store.upsert(performance_documents(rankings_df), label)
    return store


def backfill_performance(
    spark: SparkSession,
    source: EmployeeSource,
    path: str,
    start_month: str,
    end_month: str,
    limit: int = 10,
) -> PeriodTable:
    """Upsert documents for an inclusive month range in one write; other periods are unchanged."""
    store = performance_store(spark, path)
    rankings_df = top_performers_by_month(
        load_employees(spark, source, _REQUIRED_COLUMNS), start_month, end_month, limit
    )
    store.upsert(performance_documents(rankings_df))
    return store


def performance_rows(documents_df: DataFrame) -> DataFrame:
    """Flatten documents to one row per period, department and rank."""
    performer = explode(flatten("departmentTopPerformers.topPerformers"))
    flattened_df = documents_df.withColumn("listed", performer).select(
        "period", *flatten_struct("listed", _PERFORMER_FIELDS)
    )
    return flattened_df.select(
        *dict.fromkeys(["period", "department", *flattened_df.columns])
    )
