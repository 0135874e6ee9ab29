"""Profiling, data quality and employment history queries on the employee table."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import profile, spells, updates
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.periods import (
    FIRST_PERIOD,
    REPORT_MONTH,
    TENURE_MONTH,
    YEAR_START,
)
from rosterlens.schema import NUMERIC_FEATURES
from rosterlens.sources.tables import read_table

_REPORT_MONTH_SQL = sql.month_literal(REPORT_MONTH)


def workforce_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row and column counts, earliest joining month and class balance."""
    return profile.workforce_profile(read_table(spark, data_dir, "employees"))


WORKFORCE_PROFILE_SQL = f"""
WITH spells AS ({sql.SPELLS})
SELECT attrition, count(*) AS employees,
    count(*) / (SELECT count(attrition) FROM spells) AS share,
    (SELECT count(*) FROM spells) AS total_rows,
    (SELECT count(*)::INT FROM (DESCRIBE employees)) AS column_count,
    (SELECT {sql.label("min(j)")} FROM spells) AS first_joining_month
FROM spells WHERE attrition IS NOT NULL GROUP BY attrition
"""


def employee_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality violations that would otherwise go unnoticed in the reports."""
    return profile.quality_audit(read_table(spark, data_dir, "employees"))


EMPLOYEE_QUALITY_AUDIT_SQL = f"""
WITH spells AS ({sql.SPELLS}), checks AS (
    SELECT employee_id,
        j IS NULL AS no_joining_month,
        termination_month_year <> '' AND t IS NULL AS bad_termination_month,
        t < j AS exit_before_joining,
        attrition = 'Yes' AND t IS NULL AS leaver_without_exit,
        attrition = 'No' AND t IS NOT NULL AS stayer_with_exit,
        coalesce(attrition, '') NOT IN ('Yes', 'No') AS bad_attrition_flag,
        coalesce(overtime_done, '') NOT IN ('Yes', 'No') AS bad_overtime_flag,
        {" OR ".join(f"{sql.usable(name)} IS NULL" for name in NUMERIC_FEATURES)} AS missing_number
    FROM spells
)
SELECT employee_id, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE employee_id) INTO NAME rule VALUE broken) WHERE broken
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and quartiles of each numeric feature."""
    return profile.approximate_quantiles(read_table(spark, data_dir, "employees"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each string column."""
    return profile.approximate_cardinality(read_table(spark, data_dir, "employees"))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment spells with parsed dates, a validity flag and completed years of tenure."""
    return spells.employment_spells(
        read_table(spark, data_dir, "employees"), TENURE_MONTH
    )


EMPLOYMENT_SPELLS_SQL = f"""
SELECT employee_id, j AS joining_date, t AS termination_date,
    j IS NOT NULL AND (t IS NULL OR t >= j) AS is_valid,
    CASE WHEN j IS NOT NULL AND work_experience_years IS NOT NULL THEN least(
        greatest(date_diff('month', j, {sql.month_literal(TENURE_MONTH)}) // 12, 0), work_experience_years
    )::INT END AS tenure_years
FROM ({sql.SPELLS})
"""


def month_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return everyone employed in the report month, with a flag for each definition of active."""
    return spells.month_roster(read_table(spark, data_dir, "employees"), REPORT_MONTH)


MONTH_ROSTER_SQL = f"""
SELECT employee_id, department, manager_id, {sql.at_open(_REPORT_MONTH_SQL)} AS at_open,
    {sql.at_close(_REPORT_MONTH_SQL)} AS at_close, coalesce(attrition = 'No', false) AS retained
FROM ({sql.SPELLS}) WHERE {sql.employed_during(_REPORT_MONTH_SQL)}
"""


def hires_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hire or exit in the year to date."""
    employees = read_table(spark, data_dir, "employees")
    return spells.hires_and_exits(employees, YEAR_START, REPORT_MONTH)


HIRES_AND_EXITS_SQL = f"""
WITH spells AS ({sql.SPELLS})
SELECT employee_id, movement, {sql.label("m")} AS month, full_name, department, job_role
FROM (SELECT *, 'hire' AS movement, j AS m FROM spells UNION ALL SELECT *, 'exit', t FROM spells)
WHERE m BETWEEN {sql.month_literal(YEAR_START)} AND {_REPORT_MONTH_SQL}
"""


def employee_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee and active month, with age and tenure bands for drill-down."""
    employees = read_table(spark, data_dir, "employees")
    return spells.employee_months(employees, FIRST_PERIOD, REPORT_MONTH)


EMPLOYEE_MONTHS_SQL = f"""
SELECT employee_id, {sql.label("m")} AS month, department, {sql.AGE_BAND} AS age_band,
    {sql.TENURE_BAND} AS tenure_band, {sql.at_close("m")} AS at_close
FROM ({sql.SPELLS}) JOIN ({sql.month_range(sql.month_literal(FIRST_PERIOD), _REPORT_MONTH_SQL)}) ON {sql.employed_during("m")}
"""


def employee_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each employee's department, role and manager."""
    return updates.assignment_history(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "employee_updates"),
    )


EMPLOYEE_ASSIGNMENT_HISTORY_SQL = """
WITH states AS (
    SELECT employee_id, NULL::TIMESTAMP AS valid_from, false AS erased,
        department, job_role, manager_id
    FROM employees
    UNION ALL
    SELECT employee_id, make_timestamp(epoch_us(changed_at)), is_deleted,
        department, job_role, manager_id
    FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
    QUALIFY erased OR lag(erased, 1, true) OVER w
        OR department IS DISTINCT FROM lag(department) OVER w
        OR job_role IS DISTINCT FROM lag(job_role) OVER w
        OR manager_id IS DISTINCT FROM lag(manager_id) OVER w
)
SELECT employee_id, (count(*) FILTER (NOT erased) OVER w)::INT AS version,
    department, job_role, manager_id, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT erased
"""
