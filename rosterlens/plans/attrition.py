"""Queries for historical attrition and attrition forecasts."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import attrition, forecast
from rosterlens.analytics.risk_lists import filter_valid_scores
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.periods import (
    FIRST_PERIOD,
    FORECAST_MONTH,
    REPORT_MONTH,
    YEAR_START,
)
from rosterlens.sources.tables import read_table

_JANUARY = sql.month_literal(YEAR_START)
_MONTH = sql.month_literal(REPORT_MONTH)

_YEAR_FIGURES = f"""count(*) FILTER {sql.at_open(_JANUARY)} AS opening_employees,
    count(*) FILTER {sql.employed_during(_MONTH)} AS total_employees,
    count(*) FILTER (t BETWEEN {_JANUARY} AND {_MONTH}) AS exits_ytd,
    {sql.round_half_even(sql.share("exits_ytd", "(opening_employees + total_employees) / 2") + " * 100")}
        AS attrition_rate"""


def _change_sql(current: str, previous: str) -> str:
    return sql.round_half_even(
        f"""CASE WHEN {previous} <> 0
        THEN ({current} - {previous}) / {previous} * 100 WHEN {current} = 0 THEN 0 ELSE 100 END"""
    )


def _forecast_sql(team_expr: str, first_month: str, last_month: str) -> str:
    """Build CTEs for each team's monthly attrition rates and the forecast as of each month."""
    return f"""
    spells AS (SELECT *, {team_expr} AS team FROM ({sql.SPELLS})), team_months AS (
        SELECT team, unnest(generate_series({first_month}, {last_month}, INTERVAL 1 MONTH))::DATE AS m
        FROM (SELECT {team_expr} AS team FROM employees GROUP BY ROLLUP (department, manager_id))
        WHERE team IS NOT NULL
    ), rates AS (
        SELECT team, m, count(*) FILTER {sql.at_open("m")} AS opening,
            count(*) FILTER {sql.employed_during("m")} AS headcount, count(*) FILTER (t = m) AS exits,
            {sql.round_half_even(sql.share("exits", "opening") + " * 100")} AS rate
        FROM (SELECT DISTINCT * FROM team_months) LEFT JOIN spells USING (team) GROUP BY team, m
    ), trends AS (
        SELECT *, list_reduce(so_far, lambda a, b: a + b) / len(so_far) AS mean_rate,
            list_aggregate(so_far, 'stddev_pop') AS std_rate,
            (rate - so_far[-least(month(m), 3)]) / least(month(m), 3) AS trend
        FROM (
            SELECT *, list(rate) OVER (PARTITION BY team, year(m) ORDER BY m) AS so_far FROM rates
        )
    ), forecasts AS (
        SELECT *, (m + to_months(k::INT))::DATE AS target,
            greatest(0, least(mean_rate + trend * k * 5e-1, 2 * mean_rate)) AS x,
            greatest(0, x - 15e-1 * std_rate) AS low, x + 15e-1 * std_rate AS high
        FROM (SELECT *, unnest(range(1, 13 - month(m))) AS k FROM trends)
    )"""


def timeline_sql(as_of: str) -> str:
    """Build the SQL for the twelve-month attrition timeline as of a given month."""
    month = sql.month_literal(as_of)
    return f"""
    WITH {_forecast_sql("'all'", f"date_trunc('year', {month})", month)}
    SELECT {sql.label("m")} AS month, 'actual' AS kind, opening AS total_employees,
        exits AS attrition_count, rate AS attrition_rate,
        NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
    FROM rates
    UNION ALL
    SELECT {sql.label("target")}, 'predicted', headcount,
        round_even(x / 100 * headcount, 0)::BIGINT,
        {sql.round_half_even("x")}, {sql.round_half_even("low")}, {sql.round_half_even("high")}
    FROM forecasts WHERE m = {month}"""


def attrition_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly attrition KPIs and their month-over-month percentage changes."""
    employees = read_table(spark, data_dir, "employees")
    return attrition.attrition_kpis(employees, FIRST_PERIOD, REPORT_MONTH)


ATTRITION_KPIS_SQL = f"""
WITH months AS (
    SELECT m, m - INTERVAL 1 MONTH AS last_month
    FROM ({sql.month_range(sql.month_literal(FIRST_PERIOD), _MONTH)})
), counts AS (
    SELECT m, count(*) FILTER {sql.employed_during("m")} AS total,
        count(*) FILTER {sql.employed_during("last_month")} AS last_total,
        count(*) FILTER (t = m) AS exits, count(*) FILTER (t = last_month) AS last_exits,
        count(*) FILTER (j = m) AS hires, count(*) FILTER (j = last_month) AS last_hires,
        {sql.share("exits", "last_total")} * 100 AS rate,
        {sql.share("last_exits", "last_total")} * 100 AS last_rate
    FROM months LEFT JOIN ({sql.SPELLS}) ON least(j, t) <= m GROUP BY m
)
SELECT {sql.label("m")} AS month,
    total AS total_employees, {_change_sql("total", "last_total")} AS total_employees_change,
    exits, {_change_sql("exits", "last_exits")} AS exits_change,
    hires AS new_hires, {_change_sql("hires", "last_hires")} AS new_hires_change,
    {sql.round_half_even("rate")} AS attrition_rate,
    {_change_sql("rate", "last_rate")} AS attrition_rate_change
FROM counts
"""


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount, year-to-date exits and attrition rate."""
    return attrition.attrition_by_department(
        read_table(spark, data_dir, "employees"), REPORT_MONTH
    )


ATTRITION_BY_DEPARTMENT_SQL = f"""
SELECT * EXCLUDE opening_employees FROM (
    SELECT department, {_YEAR_FIGURES}
    FROM ({sql.SPELLS}) WHERE department IS NOT NULL GROUP BY department
)
"""


def attrition_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date attrition by department, gender and age band, with all subtotals."""
    return attrition.attrition_by_segment(
        read_table(spark, data_dir, "employees"), REPORT_MONTH
    )


ATTRITION_BY_SEGMENT_SQL = f"""
SELECT grouping(department, gender, age_band)::INT AS rolled_up, department, gender, age_band,
    {_YEAR_FIGURES}
FROM (SELECT *, {sql.AGE_BAND} AS age_band FROM ({sql.SPELLS}))
GROUP BY CUBE (department, gender, age_band) HAVING count(*) > 0
"""


def manager_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's span, exits, engagement and expected leavers to find at-risk teams."""
    employees = read_table(spark, data_dir, "employees")
    scores = filter_valid_scores(read_table(spark, data_dir, "outside_scores"))
    return attrition.manager_team_summary(employees, scores, REPORT_MONTH)


MANAGER_TEAM_SUMMARY_SQL = f"""
SELECT manager_id, count(*) AS span, count(*) FILTER {sql.employed_during(_MONTH)} AS active_employees,
    count(*) FILTER (t BETWEEN {_JANUARY} AND {_MONTH}) AS exits_ytd,
    avg({sql.usable("engagement_score")}) FILTER {sql.employed_during(_MONTH)} AS mean_engagement,
    count(p) AS scored_stayers, count(*) FILTER (p > 6e-1) AS high_risk,
    coalesce(sum(p), 0) AS expected_leavers
FROM ({sql.SPELLS})
LEFT JOIN (SELECT employee_id, p FROM ({sql.SCORED_EMPLOYEES}) WHERE attrition = 'No') USING (employee_id)
WHERE manager_id IS NOT NULL GROUP BY manager_id
"""


def attrition_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly attrition for the year to date and a forecast with bounds through December."""
    return forecast.attrition_timeline(
        read_table(spark, data_dir, "employees"), FORECAST_MONTH
    )


ATTRITION_TIMELINE_SQL = timeline_sql(FORECAST_MONTH)

_TREND_FIGURES = ", ".join(
    f"{sql.round_half_even(name, 6)} AS {name}"
    for name in ("mean_rate", "std_rate", "trend")
)


def attrition_trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide mean, standard deviation and trend used by the timeline forecast."""
    return forecast.attrition_trends(
        read_table(spark, data_dir, "employees"), FORECAST_MONTH
    )


ATTRITION_TREND_STATS_SQL = f"""
WITH {_forecast_sql("'all'", _JANUARY, sql.month_literal(FORECAST_MONTH))}
SELECT {_TREND_FIGURES} FROM trends WHERE m = {sql.month_literal(FORECAST_MONTH)}
"""


def department_attrition_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's monthly attrition mean, stddev and recent trend for each department."""
    employees = read_table(spark, data_dir, "employees")
    return forecast.attrition_trends(employees, REPORT_MONTH, ["department"])


DEPARTMENT_ATTRITION_TRENDS_SQL = f"""
WITH {_forecast_sql("department", _JANUARY, _MONTH)}
SELECT team AS department, {_TREND_FIGURES} FROM trends WHERE m = {_MONTH}
"""


def manager_attrition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast attrition through the end of the year for each manager's team."""
    employees = read_table(spark, data_dir, "employees")
    return forecast.attrition_forecast(employees, FORECAST_MONTH, ["manager_id"])


MANAGER_ATTRITION_FORECAST_SQL = f"""
WITH {_forecast_sql("manager_id", _JANUARY, sql.month_literal(FORECAST_MONTH))}
SELECT team AS manager_id, {sql.label("target")} AS month, headcount AS total_employees,
    {sql.round_half_even("x", 6)} AS attrition_rate, {sql.round_half_even("low", 6)} AS lower_bound,
    {sql.round_half_even("high", 6)} AS upper_bound,
    {sql.round_half_even("x / 100 * headcount", 6)} AS expected_exits
FROM forecasts WHERE m = {sql.month_literal(FORECAST_MONTH)} AND headcount > 0
"""


def attrition_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast as of each past month against actual attrition."""
    employees = read_table(spark, data_dir, "employees")
    return forecast.forecast_backtest(employees, FIRST_PERIOD, REPORT_MONTH)


ATTRITION_FORECAST_BACKTEST_SQL = f"""
WITH {_forecast_sql("'all'", sql.month_literal(FIRST_PERIOD), _MONTH)}
SELECT {sql.label("forecasts.m")} AS as_of, {sql.label("target")} AS month, k::INT AS horizon,
    {sql.round_half_even("x", 6)} AS predicted_rate, {sql.round_half_even("low", 6)} AS lower_bound,
    {sql.round_half_even("high", 6)} AS upper_bound, {sql.round_half_even("rates.rate", 6)} AS actual_rate,
    {sql.round_half_even("x - rates.rate", 6)} AS forecast_error,
    actual_rate BETWEEN lower_bound AND upper_bound AS within_bounds
FROM forecasts JOIN rates ON rates.m = target
"""
