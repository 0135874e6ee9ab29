"""Attrition risk queries based on the scorecard or on external scores."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, lit

from rosterlens.analytics import risk_lists, scorecard
from rosterlens.analytics.calibration import calibrate_departments
from rosterlens.analytics.outcomes import outcomes_by_decile
from rosterlens.jobs.scorecard import load_scorecard, refit_scorecard
from rosterlens.plans import sql_parts as sql
from rosterlens.session import create_literal_df, new_work_dir
from rosterlens.sources.tables import read_table

_PERCENTAGE = f"{sql.round_half_even('p * 100')} AS attrition_probability"


def read_scored_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read employees that have a valid external score, adding ``label`` and ``probability``."""
    employees = read_table(spark, data_dir, "employees")
    return risk_lists.with_scores(
        employees, read_table(spark, data_dir, "outside_scores")
    )


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, "employees")
    return scorecard.with_risk(
        employees, read_table(spark, data_dir, "manager_offsets")
    )


def risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each employee's attrition risk using the fixed scorecard and their manager's offset."""
    risk_scores = _read_risk_scores(spark, data_dir)
    return risk_scores.select("employee_id", "manager_offset", "logit", "probability")


def scorecard_sql(table: str) -> str:
    """Build SQL that computes the scorecard risk for each row of ``table``."""
    return f"""
    SELECT employee_id, coalesce({sql.usable("risk_offset")}, 0) AS manager_offset,
        -12e-1 - 1e-2 * age + 2e-2 * distance_from_home_km
            - 6e-1 * ln(CASE WHEN isfinite(base_pay) AND base_pay > -1 THEN 1 + base_pay END)
            - {sql.usable("engagement_score")} - 3e-2 * {sql.usable("percent_salary_hike")}
            - 2e-2 * {sql.usable("bonus_percent")} + 2e-2 * leaves_taken_last_year
            + 12e-2 * no_of_companies_worked - 5e-2 * years_at_company
            - 12e-2 * {sql.usable("performance_rating")} - 3e-2 * count_courses_done_last_year
            + 5e-2 * years_since_last_promotion
            + CASE WHEN overtime_done = 'Yes' THEN 15e-2 ELSE 0 END
            + CASE WHEN contract_type = 'Contract' THEN 4e-1 ELSE 0 END + manager_offset AS logit,
        1 / (1 + exp(-logit)) AS probability
    FROM {table} LEFT JOIN manager_offsets USING (manager_id)"""


RISK_SCORECARD_SQL = scorecard_sql("employees")


def risk_scorecard_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit scorecard weights and manager offsets on observed attrition and return odds ratios."""
    path = new_work_dir(spark, "scorecard")
    refit_scorecard(spark, read_table(spark, data_dir, "employees"), path)
    model = load_scorecard(spark, path)
    weights = [
        ("weight", name, model.employees, math.exp(x))
        for name, x in model.weights.items()
    ]
    managers = model.offsets.select(
        lit("manager"), "manager_id", "employees", exp("risk_offset")
    )
    ddl = "kind string, name string, employees bigint, odds_ratio double"
    return create_literal_df(spark, weights, ddl).union(managers)


def calibrate_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all scorecard risks towards the target attrition rate with a single logit shift."""
    calibrated = scorecard.calibrate_base_rate(_read_risk_scores(spark, data_dir))
    return calibrated.select("employee_id", "raw_probability", "shift", "probability")


CALIBRATE_BASE_RATE_SQL = f"""
WITH risks AS ({RISK_SCORECARD_SQL}), shifted AS (
    SELECT employee_id, logit, probability AS raw_probability,
        nullif(nullif(avg(probability) OVER (), 0), 1) AS q
    FROM risks
)
SELECT employee_id, raw_probability, ln(15e-2 / 85e-2) - ln(q / (1 - q)) AS shift,
    1 / (1 + exp(-(logit + shift))) AS probability
FROM shifted
"""


def department_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shift per department at which mean scorecard risk equals the attrition rate."""
    return calibrate_departments(_read_risk_scores(spark, data_dir))


def top_risk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten retained employees with the highest attrition risk in each department."""
    return risk_lists.top_risk_by_department(read_scored_employees(spark, data_dir))


TOP_RISK_BY_DEPARTMENT_SQL = f"""
SELECT department,
    row_number() OVER (PARTITION BY department ORDER BY p DESC, employee_id)::INT AS rank,
    employee_id, full_name, age, job_role, years_at_company, engagement_score, performance_rating,
    {_PERCENTAGE}
FROM ({sql.SCORED_EMPLOYEES}) WHERE attrition = 'No' AND department IS NOT NULL QUALIFY rank <= 10
"""


def top_risk_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk employees overall, with predicted and actual outcomes."""
    return risk_lists.top_risk_overall(read_scored_employees(spark, data_dir))


TOP_RISK_OVERALL_SQL = f"""
SELECT row_number() OVER (ORDER BY p DESC, employee_id)::INT AS rank, employee_id, full_name, age,
    department, years_at_company, engagement_score, attrition, {_PERCENTAGE},
    CASE WHEN p > 5e-1 THEN 'Yes' ELSE 'No' END AS prediction
FROM ({sql.SCORED_EMPLOYEES}) QUALIFY rank <= 10
"""


def missed_attritions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest-scoring false negatives and the total false negative count."""
    return risk_lists.top_false_negatives(read_scored_employees(spark, data_dir))


MISSED_ATTRITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY p, employee_id)::INT AS rank, employee_id, full_name, department,
    years_at_company, engagement_score, {_PERCENTAGE}, count(*) OVER () AS total_missed,
    {sql.round_half_even("total_missed / leavers * 100")} AS missed_pct
FROM (SELECT *, count(*) OVER () AS leavers FROM ({sql.SCORED_EMPLOYEES}) WHERE leaver)
WHERE p <= 5e-1 QUALIFY rank <= 5
"""


def risk_outcome_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the subsequent attrition captured by each risk decile, per department."""
    updates = read_table(spark, data_dir, "employee_updates")
    return outcomes_by_decile(read_scored_employees(spark, data_dir), updates)


RISK_OUTCOME_REVIEW_SQL = f"""
WITH ranked AS (
    SELECT employee_id, department, p,
        (row_number() OVER (PARTITION BY department ORDER BY p DESC, employee_id) - 1) * 10
            // count(*) OVER (PARTITION BY department) + 1 AS decile
    FROM ({sql.SCORED_EMPLOYEES}) WHERE attrition = 'No' AND department IS NOT NULL
), latest AS (
    SELECT employee_id, is_deleted, attrition FROM employee_updates
    QUALIFY
        row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT department, decile::INT AS decile, count(*) AS employees, avg(p) AS mean_probability,
    count(*) FILTER (is_deleted) AS erased,
    count(*) FILTER (NOT is_deleted AND attrition = 'Yes') AS leavers,
    leavers / nullif(count(*) - erased, 0) AS leave_rate,
    leave_rate * sum(count(*) - erased) OVER own / nullif(sum(leavers) OVER own, 0) AS lift,
    sum(leavers) OVER (own ORDER BY decile) / nullif(sum(leavers) OVER own, 0) AS captured_share
FROM ranked LEFT JOIN latest USING (employee_id)
GROUP BY department, decile WINDOW own AS (PARTITION BY department)
"""
