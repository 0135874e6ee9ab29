"""Queries that stream all available data from a table and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.plans import sql_parts as sql
from rosterlens.plans.headcount import headcount_sql
from rosterlens.plans.loading import EMPLOYEE_CSV_REJECTS_SQL
from rosterlens.plans.models import save_model_of_all_employees
from rosterlens.plans.risk import scorecard_sql
from rosterlens.schema import DIRECTORY_COLUMNS, TABLE_SCHEMAS
from rosterlens.session import new_work_dir
from rosterlens.sources.tables import read_table, stream_parquet, table_path
from rosterlens.streaming.activity import UpdateActivity
from rosterlens.streaming.directory import LiveDirectory
from rosterlens.streaming.headcount import LiveHeadcount
from rosterlens.streaming.ingest import LineIngest
from rosterlens.streaming.scoring import JoinerScoring
from rosterlens.streaming.watchlist import RiskWatchlist


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def _read_snapshot_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), _read_stream(
        spark, data_dir, "employee_updates"
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV export lines and return skipped, accepted and quarantined counts per file."""
    job = LineIngest(spark, new_work_dir(spark, "line-ingest"))
    job.start(_read_stream(spark, data_dir, "employee_lines")).awaitTermination()
    return job.tally.read()


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (coalesce(line_text, '') = '' OR starts_with(line_text, 'EmployeeID,'))
        AS skipped,
    total_lines - skipped - count(reason) AS accepted, count(reason) AS rejected
FROM employee_lines LEFT JOIN (
    SELECT line_id, reason FROM ({EMPLOYEE_CSV_REJECTS_SQL}) WHERE reason <> 'superseded'
) USING (line_id)
GROUP BY file_name
"""


def stream_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the employee directory and return the result."""
    job = LiveDirectory(spark, new_work_dir(spark, "live-directory"))
    job.start(*_read_snapshot_and_updates(spark, data_dir)).awaitTermination()
    return job.directory.read()


STREAM_DIRECTORY_UPSERT_SQL = f"""
SELECT {", ".join(DIRECTORY_COLUMNS)}, last_update_id FROM ({sql.CORRECTED_EMPLOYEES})
"""


def stream_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly headcount chart from a stream of hires, exits and corrections."""
    job = LiveHeadcount(spark, new_work_dir(spark, "live-headcount"))
    job.start(*_read_snapshot_and_updates(spark, data_dir)).awaitTermination()
    return job.chart.read()


STREAM_HEADCOUNT_MONTHLY_SQL = f"""
SELECT month, total_employees, new_hires, departures FROM ({headcount_sql(f"({sql.CORRECTED_EMPLOYEES})")})
"""


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, deletes, records with an exit and late arrivals per day and department."""
    job = UpdateActivity(spark, new_work_dir(spark, "update-activity"))
    job.start(_read_stream(spark, data_dir, "employee_updates")).awaitTermination()
    return job.counts.read()


STREAM_UPDATE_ACTIVITY_SQL = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, department,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (is_deleted) AS erasures,
    count(DISTINCT update_id) FILTER (NOT is_deleted AND t IS NOT NULL) AS with_exit,
    count(DISTINCT update_id) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000)
        AS late_updates
FROM ({sql.spells_query("employee_updates")}) GROUP BY change_date, department
"""


def stream_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each department's top ten employees by scorecard risk as updates arrive."""
    manager_offsets = read_table(spark, data_dir, "manager_offsets")
    job = RiskWatchlist(spark, new_work_dir(spark, "watchlist"), manager_offsets)
    job.start(*_read_snapshot_and_updates(spark, data_dir)).awaitTermination()
    return job.watchlist.read()


STREAM_RISK_WATCHLIST_SQL = f"""
WITH corrected AS ({sql.CORRECTED_EMPLOYEES})
SELECT department,
    row_number() OVER (PARTITION BY department ORDER BY logit DESC, employee_id)::INT AS rank,
    employee_id, logit, probability
FROM corrected JOIN ({scorecard_sql("corrected")}) USING (employee_id)
WHERE attrition = 'No' AND department IS NOT NULL AND logit IS NOT NULL QUALIFY rank <= 10
"""


def stream_score_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of new joiners with a saved model."""
    model_path = save_model_of_all_employees(spark, data_dir)
    job = JoinerScoring(spark, new_work_dir(spark, "joiner-scoring"), model_path)
    job.start(_read_stream(spark, data_dir, "new_joiners")).awaitTermination()
    return job.predictions.read()
