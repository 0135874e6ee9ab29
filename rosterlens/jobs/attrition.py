"""The monthly attrition document: overall KPIs, department rates, risk lists and timeline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    explode,
    flatten,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
)

from rosterlens.analytics.attrition import attrition_by_department, attrition_kpis
from rosterlens.analytics.forecast import attrition_timeline
from rosterlens.analytics.risk_lists import top_risk_by_department, with_scores
from rosterlens.analytics.spells import preaggregate_employees
from rosterlens.functions.months import month_number, month_text
from rosterlens.jobs.documents import build_struct, flatten_struct, collect_sorted_list
from rosterlens.learning.model import AttritionModel
from rosterlens.schema import MONTH_COLUMNS, RAW_FEATURES
from rosterlens.session import checkpoint
from rosterlens.sources.store import PeriodTable
from rosterlens.sources.tables import EmployeeSource, load_employees

# Mappings from the document's nested struct fields to their source columns.
_KPI_FIELDS = {
    "totalEmployees": "total_employees",
    "totalEmployeesChange": "total_employees_change",
    "exitsThisMonth": "exits",
    "exitsChange": "exits_change",
    "newHiresThisMonth": "new_hires",
    "newHiresChange": "new_hires_change",
    "attritionRateThisMonth": "attrition_rate",
    "attritionRateChange": "attrition_rate_change",
}
_DEPARTMENT_METRICS = {
    "totalEmployees": "total_employees",
    "exitsYTD": "exits_ytd",
    "attritionRate": "attrition_rate",
}
_EMPLOYEE_FIELDS = {
    "employeeId": "employee_id",
    "fullName": "full_name",
    "age": "age",
    "jobRole": "job_role",
    "yearsAtCompany": "years_at_company",
    "engagementScore": "engagement_score",
    "performanceRating": "performance_rating",
}
_RISK_METRICS = {"attritionProbability": "attrition_probability"}
_RISK_LIST_FIELDS = {"rank": "rank"} | _EMPLOYEE_FIELDS | _RISK_METRICS
_TIMELINE_METRICS = {
    "attritionCount": "attrition_count",
    "attritionRate": "attrition_rate",
    "lowerBound": "lower_bound",
    "upperBound": "upper_bound",
    "totalEmployees": "total_employees",
}

_REQUIRED_COLUMNS = (
    *_EMPLOYEE_FIELDS.values(),
    "attrition",
    "department",
    *MONTH_COLUMNS,
)


def attrition_store(spark: SparkSession, path: str) -> PeriodTable:
    """Return the table of attrition documents, keyed by report date."""
    return PeriodTable(spark, path, "reportDate")


def attrition_document(
    employees_df: DataFrame, scored_df: DataFrame, as_of: str
) -> DataFrame:
    """Build the attrition document for ``as_of``. Only the risk lists depend on ``scored_df``."""
    risk_lists_df = (
        top_risk_by_department(scored_df)
        .groupBy("department")
        .agg(
            collect_sorted_list("rank", build_struct(_RISK_LIST_FIELDS)).alias(
                "topRiskEmployees"
            )
        )
    )
    preaggregated_df = checkpoint(preaggregate_employees(employees_df, "department"))
    sections = {
        "overallMetrics": attrition_kpis(preaggregated_df, as_of, as_of).select(
            build_struct(_KPI_FIELDS)
        ),
        "departmentMetrics": attrition_by_department(preaggregated_df, as_of).agg(
            collect_sorted_list(
                "department",
                build_struct({"department": "department"} | _DEPARTMENT_METRICS),
            )
        ),
        "topRiskEmployeesByDepartment": risk_lists_df.agg(
            collect_sorted_list("department", struct("department", "topRiskEmployees"))
        ),
        "attritionTimeline": attrition_timeline(preaggregated_df, as_of).agg(
            collect_sorted_list(
                "month",
                build_struct({"month": "month", "type": "kind"} | _TIMELINE_METRICS),
            )
        ),
    }
    month = month_number(as_of)
    return employees_df.sparkSession.range(1, numPartitions=1).select(
        lit(month_text(month)).alias("reportDate"),
        lit(month // 12).alias("reportYear"),
        current_timestamp().alias("timestamp"),
        *(section_df.scalar().alias(field) for field, section_df in sections.items()),
    )


def publish_attrition(
    spark: SparkSession,
    source: EmployeeSource,
    scores_df: DataFrame,
    path: str,
    as_of: str,
) -> PeriodTable:
    """Upsert the document for ``as_of``, with risk lists from supplied probabilities."""
    employees_df = load_employees(spark, source, _REQUIRED_COLUMNS)
    store = attrition_store(spark, path)
    store.upsert(
        attrition_document(employees_df, with_scores(employees_df, scores_df), as_of)
    )
    return store


def publish_attrition_from_model(
    spark: SparkSession, source: EmployeeSource, model_path: str, path: str, as_of: str
) -> PeriodTable:
    """Upsert the document for ``as_of``, with risk lists from a saved model.

    The model is loaded first, so a missing model fails the job before the store is accessed.
    """
    model = AttritionModel.load(spark, model_path)
    employees_df = load_employees(spark, source, (*_REQUIRED_COLUMNS, *RAW_FEATURES))
    store = attrition_store(spark, path)
    store.upsert(attrition_document(employees_df, model.score(employees_df), as_of))
    return store


def risk_list_rows(documents_df: DataFrame) -> DataFrame:
    """Flatten the risk lists to one row per report date, department and rank."""
    risk_lists_df = documents_df.select(
        "reportDate", inline("topRiskEmployeesByDepartment")
    )
    return risk_lists_df.withColumn("listed", explode("topRiskEmployees")).select(
        col("reportDate").alias("report_date"),
        "department",
        *flatten_struct("listed", _RISK_LIST_FIELDS),
    )


def attrition_rows(documents_df: DataFrame) -> DataFrame:
    """Flatten documents to one row per non-null metric value.

    Outside the risk lists, ``rank`` is 0 and ``employee_id`` is null.
    """

    def build_department_item(record: Column) -> Column:
        return _build_item_struct(
            "department", record["department"], record, _DEPARTMENT_METRICS
        )

    def build_timeline_item(record: Column) -> Column:
        return _build_item_struct(
            record["type"], record["month"], record, _TIMELINE_METRICS
        )

    def build_risk_items(risk_list: Column) -> Column:
        def build_employee_item(record: Column) -> Column:
            department = risk_list["department"]
            employee_id = record["employeeId"]
            return _build_item_struct(
                "risk", department, record, _RISK_METRICS, record["rank"], employee_id
            )

        return transform(risk_list["topRiskEmployees"], build_employee_item)

    items = concat(
        array(
            _build_item_struct(
                "overall", col("reportDate"), col("overallMetrics"), _KPI_FIELDS
            )
        ),
        transform("departmentMetrics", build_department_item),
        flatten(transform("topRiskEmployeesByDepartment", build_risk_items)),
        transform("attritionTimeline", build_timeline_item),
    )
    return (
        documents_df.select(col("reportDate").alias("report_date"), inline(items))
        .select("*", explode("figures").alias("metric", "value"))
        .filter(col("value").isNotNull())
        .drop("figures")
    )


def _build_item_struct(
    section: Column | str,
    item_name: Column,
    record: Column,
    metric_fields: Mapping[str, str],
    rank: Column | int = 0,
    employee_id: Column | None = None,
) -> Column:
    values = array(*(record[field].cast("double") for field in metric_fields))
    return struct(
        lit(section).alias("section"),
        item_name.alias("item"),
        lit(rank).alias("rank"),
        lit(employee_id).cast("bigint").alias("employee_id"),
        map_from_arrays(lit(list(metric_fields.values())), values).alias("figures"),
    )
