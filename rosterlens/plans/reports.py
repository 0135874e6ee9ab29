"""Queries that write report documents to a store, read them back and return flattened rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from rosterlens.analytics.updates import apply_updates
from rosterlens.jobs.attrition import attrition_rows, publish_attrition
from rosterlens.jobs.dashboard import dashboard_rows, publish_dashboard
from rosterlens.jobs.diversity import (
    DIVERSITY_INPUTS,
    diversity_rows,
    export_latest_json,
    publish_diversity,
)
from rosterlens.jobs.monthly import MonthlyRun
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.attrition import (
    ATTRITION_BY_DEPARTMENT_SQL,
    ATTRITION_KPIS_SQL,
    timeline_sql,
)
from rosterlens.plans.headcount import (
    DASHBOARD_CARDS_HISTORY_SQL,
    HEADCOUNT_MONTHLY_SQL,
    diversity_sql,
    headcount_sql,
)
from rosterlens.plans.loading import EMPLOYEE_CSV_INGEST_SQL
from rosterlens.plans.performance import top_performers_sql
from rosterlens.plans.periods import (
    CORRECTED_PERIODS,
    FIRST_PERIOD,
    FORECAST_MONTH,
    PERFORMANCE_PERIOD,
    REPORT_MONTH,
    YEAR_START,
)
from rosterlens.plans.risk import TOP_RISK_BY_DEPARTMENT_SQL
from rosterlens.session import new_work_dir
from rosterlens.sources.tables import read_table, table_path


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's monthly headcount chart with the latest month's cards on each row."""
    employees = read_table(spark, data_dir, "employees")
    store = publish_dashboard(spark, employees, new_work_dir(spark, "dashboard"))
    return dashboard_rows(store.read())


DASHBOARD_REPORT_SQL = f"""
SELECT chart.month, chart.total_employees, new_hires, departures, cards.month AS current_month,
    cards.* EXCLUDE (month, total_employees)
FROM ({HEADCOUNT_MONTHLY_SQL}) chart
JOIN (SELECT * FROM ({DASHBOARD_CARDS_HISTORY_SQL}) ORDER BY month DESC LIMIT 1) cards
    ON chart.month <= cards.month
"""


def diversity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly diversity reports: gender, age and tenure mix, and gender by department."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "diversity")
    store = publish_diversity(spark, employees, path, FIRST_PERIOD, REPORT_MONTH)
    return diversity_rows(store.read())


DIVERSITY_REPORT_SQL = diversity_sql("employees", FIRST_PERIOD, REPORT_MONTH)


def diversity_period_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the diversity store, then upsert recent months from corrected records."""
    employees = read_table(spark, data_dir, "employees").select(
        "employee_id", *DIVERSITY_INPUTS
    )
    corrected = apply_updates(
        employees, read_table(spark, data_dir, "employee_updates")
    )
    path = new_work_dir(spark, "diversity")
    publish_diversity(spark, employees, path, FIRST_PERIOD, REPORT_MONTH)
    store = publish_diversity(spark, corrected, path, *CORRECTED_PERIODS)
    return diversity_rows(store.read(), col("write_no").alias("run_no"))


DIVERSITY_PERIOD_UPSERT_SQL = f"""
WITH rerun AS ({diversity_sql(f"({sql.CORRECTED_EMPLOYEES})", *CORRECTED_PERIODS)})
SELECT *, 1 AS run_no FROM ({DIVERSITY_REPORT_SQL}) WHERE period NOT IN (SELECT period FROM rerun)
UNION ALL SELECT *, 2 FROM rerun
"""


def latest_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest diversity document as JSON after a backfill and after a six-month rerun."""
    employees = read_table(spark, data_dir, "employees")
    work_dir = new_work_dir(spark, "diversity")

    def publish_and_export(
        write_no: int, start_month: str, end_month: str
    ) -> DataFrame:
        store = publish_diversity(
            spark, employees, f"{work_dir}/documents", start_month, end_month
        )
        summary = from_json("document", "period string, totalActiveEmployees bigint")
        return export_latest_json(store, f"{work_dir}/json").select(
            lit(write_no).alias("write_no"),
            summary["period"].alias("period"),
            summary["totalActiveEmployees"].alias("total_active_employees"),
            "document",
        )

    after_backfill = publish_and_export(1, FIRST_PERIOD, REPORT_MONTH)
    return after_backfill.union(publish_and_export(2, YEAR_START, FORECAST_MONTH))


def attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly attrition report, one row per metric. Risk lists use external scores."""
    employees = read_table(spark, data_dir, "employees")
    scores = read_table(spark, data_dir, "outside_scores")
    path = new_work_dir(spark, "attrition")
    return attrition_rows(
        publish_attrition(spark, employees, scores, path, REPORT_MONTH).read()
    )


ATTRITION_REPORT_SQL = f"""
WITH items AS (
    SELECT 'overall' AS section, month AS item, * EXCLUDE month
    FROM ({ATTRITION_KPIS_SQL}) WHERE month = '{REPORT_MONTH}'
    UNION ALL BY NAME
    SELECT 'department' AS section, department AS item, * EXCLUDE department
    FROM ({ATTRITION_BY_DEPARTMENT_SQL})
    UNION ALL BY NAME
    SELECT 'risk' AS section, department AS item, rank, employee_id, attrition_probability
    FROM ({TOP_RISK_BY_DEPARTMENT_SQL})
    UNION ALL BY NAME
    SELECT kind AS section, month AS item, * EXCLUDE (kind, month)
    FROM ({timeline_sql(REPORT_MONTH)})
)
SELECT '{REPORT_MONTH}' AS report_date, section, item, coalesce(rank, 0) AS rank, employee_id,
    metric, figure::DOUBLE AS value
FROM (
    UNPIVOT items ON COLUMNS(* EXCLUDE (section, item, rank, employee_id))
    INTO NAME metric VALUE figure
)
"""


def monthly_reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job through the dashboard step, resume it and return the store inventory."""
    source = table_path(data_dir, "employee_lines")
    output = new_work_dir(spark, "monthly")
    periods = (FIRST_PERIOD, REPORT_MONTH, PERFORMANCE_PERIOD)
    MonthlyRun(spark, source, output, *periods).run(["directory", "dashboard"])
    resumed_run = MonthlyRun(spark, source, output, *periods)
    resumed_run.run()
    return resumed_run.inventory()


MONTHLY_REPORTING_RUN_SQL = f"""
WITH loaded AS MATERIALIZED ({EMPLOYEE_CSV_INGEST_SQL})
SELECT 'directory' AS target, 'all' AS period, count(*) AS employees FROM loaded
UNION ALL (
    SELECT 'dashboard', month, total_employees
    FROM ({headcount_sql("loaded")}) ORDER BY month DESC LIMIT 1
)
UNION ALL
SELECT 'diversity', period, employees
FROM ({diversity_sql("loaded", FIRST_PERIOD, REPORT_MONTH)}) WHERE section = 'total'
UNION ALL
SELECT 'performance', period, count(*)
FROM ({top_performers_sql(PERFORMANCE_PERIOD, PERFORMANCE_PERIOD, "loaded")}) GROUP BY period
"""
