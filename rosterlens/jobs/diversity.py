"""Monthly diversity documents: gender, age and tenure distributions, and gender by department."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    current_timestamp,
    explode,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from rosterlens.analytics.diversity import diversity_counts
from rosterlens.functions.bands import AGE_BANDS, TENURE_BANDS
from rosterlens.operators.totals import alias_columns
from rosterlens.schema import MONTH_COLUMNS
from rosterlens.sources.store import PeriodTable, Store
from rosterlens.sources.tables import EmployeeSource, load_employees

DIVERSITY_INPUTS = ("gender", "age", "years_at_company", "department", *MONTH_COLUMNS)

# Maps each company-wide section to its document field.
_DISTRIBUTIONS = {
    "gender": "gender_distribution",
    "age": "age_distribution",
    "tenure": "tenure_distribution",
}


def diversity_store(spark: SparkSession, path: str) -> PeriodTable:
    """Return the table of diversity documents, keyed by period."""
    return PeriodTable(spark, path, "period")


def diversity_documents(
    employees_df: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Build one document for each month in the inclusive range that has active employees."""
    section = col("section")
    counts = col("counts")
    band_order = array_position(lit([*AGE_BANDS, *TENURE_BANDS]), col("category"))
    entries = sort_array(collect_list(struct(band_order, "category", "employees")))
    sections_df = (
        diversity_counts(employees_df, start_month, end_month)
        .groupBy("period", "period_total", section, "department")
        .agg(map_from_arrays(entries["category"], entries["employees"]).alias("counts"))
    )

    def get_distribution(section_name: str) -> Column:
        section_counts = any_value(when(section == section_name, counts), True)
        return coalesce(section_counts, create_map()).alias(
            _DISTRIBUTIONS[section_name]
        )

    departments = when(section == "department_gender", struct("department", counts))
    return sections_df.groupBy(lit("month").alias("frequency"), "period").agg(
        current_timestamp().alias("timestamp"),
        F.max("period_total").alias("totalActiveEmployees"),
        *map(get_distribution, _DISTRIBUTIONS),
        map_from_entries(
            array_sort(collect_list(departments), _compare_departments)
        ).alias("diversity_by_department"),
    )


def publish_diversity(
    spark: SparkSession,
    source: EmployeeSource,
    path: str,
    start_month: str,
    end_month: str,
    label: str | None = None,
) -> PeriodTable:
    """Upsert documents for an inclusive month range in one write; other periods are unchanged."""
    store = diversity_store(spark, path)
    employees_df = load_employees(spark, source, DIVERSITY_INPUTS)
    store.upsert(diversity_documents(employees_df, start_month, end_month), label)
    return store


def diversity_rows(documents_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Flatten documents to one row per period, section, department and category."""

    def build_section(
        section: str, counts: Column, department: Column | str = ""
    ) -> Column:
        return struct(
            *alias_columns(
                section=lit(section), department=lit(department), counts=counts
            )
        )

    company_wide = array(
        build_section("total", create_map(lit("all"), "totalActiveEmployees")),
        *(
            build_section(section, col(field))
            for section, field in _DISTRIBUTIONS.items()
        ),
    )
    by_department = transform(
        map_entries("diversity_by_department"),
        lambda entry: build_section("department_gender", entry["value"], entry["key"]),
    )
    return documents_df.select("*", inline(concat(company_wide, by_department))).select(
        "period",
        "section",
        "department",
        explode("counts").alias("category", "employees"),
        *extra_columns,
    )


def export_latest_json(store: PeriodTable, path: str) -> DataFrame:
    """Export the most recently stored document as JSON and return it in a ``document`` column.

    The ``timestamp`` and ``write_no`` metadata columns are excluded.
    """
    with Store(store.spark, path).publish() as version_dir:
        store.latest().drop("timestamp", "write_no").write.json(version_dir)
    return store.spark.read.text(version_dir).toDF("document")


def _compare_departments(left: Column, right: Column) -> Column:
    left_name = left["department"]
    right_name = right["department"]
    return (left_name > right_name).cast("int") - (left_name < right_name).cast("int")
