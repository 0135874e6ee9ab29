"""Queries for the performance scores and rankings of retained employees."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import performance, risk_lists
from rosterlens.jobs.performance import (
    backfill_performance,
    performance_rows,
    publish_performance,
)
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.periods import (
    PERFORMANCE_PERIOD,
    PERFORMANCE_YEAR_START,
    REPORT_MONTH,
)
from rosterlens.session import new_work_dir
from rosterlens.sources.tables import read_table


def _min_max_scale_sql(column: str) -> str:
    value = sql.usable(column)
    low = f"min({value}) OVER w"
    high = f"max({value}) OVER w"
    return f"CASE WHEN {high} = {low} THEN 50 ELSE ({value} - {low}) / ({high} - {low}) * 100 END"


def _scores_sql(start_month: str, end_month: str, table: str = "employees") -> str:
    weighted_sum = """3e-1 * rating_points + 2e-1 * engagement_points + 1e-1 * courses_points
        + 15e-2 * tenure_points + 1e-1 * hike_points + 1e-1 * bonus_points
        + 5e-2 * overtime_points"""
    return f"""
    SELECT *, {sql.label("m")} AS period, {sql.round_half_even(weighted_sum)} AS overall_score,
        CASE WHEN overall_score >= 85 THEN 'Exceptional'
            WHEN overall_score >= 70 THEN 'High Performer'
            WHEN overall_score >= 55 THEN 'Solid Performer'
            WHEN overall_score >= 40 THEN 'Needs Improvement'
            ELSE 'Critical' END AS performance_tier
    FROM (
        SELECT *, years_at_company::DOUBLE AS y, {sql.usable("avg_hours_worked_per_month")} AS h,
            {sql.usable("performance_rating")} / 5 * 100 AS rating_points,
            {sql.usable("engagement_score")} / 5 * 100 AS engagement_points,
            CASE WHEN max(count_courses_done_last_year) OVER w > 0
                THEN count_courses_done_last_year / max(count_courses_done_last_year) OVER w * 100
                ELSE 50 END AS courses_points,
            CASE WHEN y < 1 THEN 40 WHEN y < 3 THEN 60 + 10 * y WHEN y <= 7 THEN 90 + 2 * (7 - y)
                WHEN y <= 10 THEN 85 - 5 * (y - 7) ELSE 70 END AS tenure_points,
            {_min_max_scale_sql("percent_salary_hike")} AS hike_points,
            {_min_max_scale_sql("bonus_percent")} AS bonus_points,
            CASE WHEN overtime_done = 'No' THEN 100 WHEN h <= 170 THEN 90 WHEN h <= 190 THEN 75
                WHEN h <= 210 THEN 60 ELSE 40 END::DOUBLE AS overtime_points
        FROM ({sql.spells_query(table)})
        JOIN ({sql.month_range(sql.month_literal(start_month), sql.month_literal(end_month))}) ON {sql.employed_during("m")}
        WHERE attrition = 'No' WINDOW w AS (PARTITION BY m)
    )"""


def top_performers_sql(
    start_month: str, end_month: str, table: str = "employees"
) -> str:
    """Build SQL for the top ten performers per department for each month in the range."""
    return f"""
    SELECT period, department, row_number() OVER (
            PARTITION BY m, department ORDER BY overall_score DESC NULLS LAST, employee_id
        )::INT AS rank, employee_id, full_name, job_role, overall_score, performance_tier, m
    FROM ({_scores_sql(start_month, end_month, table)}) WHERE department IS NOT NULL QUALIFY rank <= 10"""


def performance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained employee's weighted score, seven component scores and tier."""
    employees = read_table(spark, data_dir, "employees")
    return performance.performance_scores(employees, PERFORMANCE_PERIOD)


PERFORMANCE_SCORES_SQL = f"""
SELECT employee_id, rating_points, engagement_points, courses_points, tenure_points, hike_points,
    bonus_points, overtime_points, overall_score, performance_tier
FROM ({_scores_sql(PERFORMANCE_PERIOD, PERFORMANCE_PERIOD)})
"""


def performance_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of retained employees across the five tiers, by department."""
    employees = read_table(spark, data_dir, "employees")
    return performance.performance_tier_mix(employees, PERFORMANCE_PERIOD)


PERFORMANCE_TIER_MIX_SQL = f"""
SELECT department, tier AS performance_tier, count(*) FILTER (own = tier) AS employees,
    count(*) FILTER (own = tier AND overall_score IS NULL) AS unscored,
    count(*) FILTER (own = tier) / count(*) AS share,
    avg(overall_score) FILTER (own = tier) AS mean_score
FROM (
    SELECT department, overall_score, performance_tier AS own, unnest(
        ['Exceptional', 'High Performer', 'Solid Performer', 'Needs Improvement', 'Critical']
    ) AS tier
    FROM ({_scores_sql(PERFORMANCE_PERIOD, PERFORMANCE_PERIOD)}) WHERE department IS NOT NULL
)
GROUP BY department, tier
"""


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly top-performer report and read back its rankings."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "performance")
    return performance_rows(
        publish_performance(spark, employees, path, PERFORMANCE_PERIOD).read()
    )


PERFORMANCE_REPORT_SQL = f"""
SELECT * EXCLUDE m FROM ({top_performers_sql(PERFORMANCE_PERIOD, PERFORMANCE_PERIOD)})
"""


def top_performers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year's top-performer reports and return the rankings with prior-month ranks."""
    employees = read_table(spark, data_dir, "employees")
    path = new_work_dir(spark, "performance")
    store = backfill_performance(
        spark, employees, path, PERFORMANCE_YEAR_START, PERFORMANCE_PERIOD
    )
    rankings = performance_rows(store.read()).drop("full_name", "job_role")
    return performance.with_previous_rank(rankings)


TOP_PERFORMERS_BACKFILL_SQL = f"""
WITH lists AS ({top_performers_sql(PERFORMANCE_YEAR_START, PERFORMANCE_PERIOD)})
SELECT this.period, this.department, this.rank, this.employee_id, this.overall_score,
    this.performance_tier, earlier.rank AS previous_rank
FROM lists this LEFT JOIN lists earlier
    ON earlier.employee_id = this.employee_id AND earlier.m = this.m - INTERVAL 1 MONTH
"""


def high_performers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high performers with high attrition risk, to prioritise retention efforts."""
    employees = read_table(spark, data_dir, "employees")
    scores = read_table(spark, data_dir, "outside_scores")
    return risk_lists.high_performers_at_risk(employees, scores, REPORT_MONTH)


HIGH_PERFORMERS_AT_RISK_SQL = f"""
SELECT employee_id, department, manager_id, overall_score, performance_tier, probability,
    row_number() OVER (ORDER BY probability DESC, employee_id) AS priority
FROM ({_scores_sql(REPORT_MONTH, REPORT_MONTH)}) JOIN outside_scores USING (employee_id)
WHERE overall_score >= 70 AND isfinite(probability) AND probability > 6e-1 AND probability <= 1
"""
