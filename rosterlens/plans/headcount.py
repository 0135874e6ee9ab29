"""Queries for headcount and workforce composition over time."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import diversity, headcount
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.periods import FIRST_PERIOD, REPORT_MONTH
from rosterlens.sources.tables import read_table

_REPORT_MONTH_SQL = sql.month_literal(REPORT_MONTH)


def headcount_sql(table: str, months_sql: str = sql.FULL_MONTH_RANGE) -> str:
    """Build SQL for monthly headcounts, hires and exits in ``table``, counted independently."""
    return f"""
    WITH spells AS ({sql.spells_query(table)})
    SELECT {sql.label("m")} AS month,
        (SELECT count(*) FROM spells WHERE {sql.at_open("m")}) AS opening_employees,
        (SELECT count(*) FROM spells WHERE {sql.employed_during("m")}) AS active_employees,
        (SELECT count(*) FROM spells WHERE {sql.at_close("m")}) AS total_employees,
        (SELECT count(*) FROM spells WHERE j = m) AS new_hires,
        (SELECT count(*) FROM spells WHERE t = m) AS departures
    FROM ({months_sql})"""


def diversity_sql(table: str, start_month: str, end_month: str) -> str:
    """Build SQL for diversity counts in ``table`` by period, section, department and category."""
    return f"""
    WITH active AS (
        SELECT {sql.label("m")} AS period, department, gender,
            {sql.AGE_BAND} AS age_band, {sql.TENURE_BAND} AS tenure_band
        FROM ({sql.spells_query(table)})
        JOIN ({sql.month_range(sql.month_literal(start_month), sql.month_literal(end_month))}) ON {sql.employed_during("m")}
    ), periods AS (SELECT DISTINCT period FROM active), bands AS (
        SELECT period, 'age' AS section, unnest(['18-25', '26-35', '36-45', '46-55', '56+']) AS band
        FROM periods
        UNION ALL SELECT period, 'tenure', unnest(['<1', '1-3', '3-5', '5-10', '10+']) FROM periods
    )
    SELECT period, 'total' AS section, '' AS department, 'all' AS category, count(*) AS employees
    FROM active GROUP BY period
    UNION ALL
    SELECT period, 'gender', '', gender, count(*)
    FROM active WHERE gender IS NOT NULL GROUP BY period, gender
    UNION ALL
    SELECT period, section, '', band, (
        SELECT count(*) FROM active
        WHERE active.period = bands.period AND band IN (age_band, tenure_band)
    ) FROM bands
    UNION ALL
    SELECT period, 'department_gender', department, gender, count(*)
    FROM active WHERE department IS NOT NULL AND gender IS NOT NULL
    GROUP BY period, department, gender"""


def headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, hires and exits for every month of the company's history."""
    return headcount.headcount_monthly(read_table(spark, data_dir, "employees"))


HEADCOUNT_MONTHLY_SQL = headcount_sql("employees")


def department_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly headcount, hires, exits and attrition rate by department."""
    return headcount.department_headcount_monthly(
        read_table(spark, data_dir, "employees")
    )


DEPARTMENT_HEADCOUNT_MONTHLY_SQL = f"""
WITH spells AS ({sql.SPELLS})
SELECT department, {sql.label("m")} AS month,
    count(*) FILTER {sql.at_open("m")} AS opening_employees,
    count(*) FILTER {sql.at_close("m")} AS total_employees,
    count(*) FILTER (j = m) AS new_hires, count(*) FILTER (t = m) AS departures,
    {sql.round_half_even(sql.share("departures", "opening_employees") + " * 100")} AS attrition_rate
FROM ({sql.FULL_MONTH_RANGE}) JOIN spells ON department IS NOT NULL
GROUP BY department, m
"""


def dashboard_cards_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard card metrics by month, for trend reporting."""
    history = headcount.dashboard_history(read_table(spark, data_dir, "employees"))
    return history.select("month", *headcount.CARD_COLUMNS)


DASHBOARD_CARDS_HISTORY_SQL = f"""
WITH spells AS ({sql.SPELLS}), months AS (
    SELECT m, m - INTERVAL 1 MONTH AS last_month, m - INTERVAL 1 YEAR AS last_year
    FROM ({sql.FULL_MONTH_RANGE})
), counts AS (
    SELECT m, count(*) FILTER {sql.at_close("m")} AS closing,
        count(*) FILTER {sql.at_close("last_month")} AS previous,
        count(*) FILTER (t = m) AS exits, count(*) FILTER (t = last_month) AS previous_exits,
        count(*) FILTER ({sql.at_close("m")} AND lower(gender) = 'male') AS males,
        count(*) FILTER ({sql.at_close("m")} AND lower(gender) = 'female') AS females,
        coalesce(avg(years_at_company::DOUBLE) FILTER {sql.at_close("m")}, 0) AS tenure,
        coalesce(avg(years_at_company::DOUBLE) FILTER {sql.at_close("last_year")}, 0) AS old_tenure
    FROM months JOIN spells ON least(j, t) <= m GROUP BY m
)
SELECT {sql.label("m")} AS month, closing AS total_employees,
    {sql.round_half_even(sql.share("closing - previous", "previous") + " * 100")} AS total_change_pct,
    {sql.round_half_even(sql.share("exits", "previous") + " * 100")} AS attrition_rate,
    {sql.round_half_even("attrition_rate - " + sql.share("previous_exits", "previous") + " * 100")}
        AS attrition_change_pct,
    CASE WHEN females = 0 THEN males::VARCHAR
        ELSE printf('%.1f', {sql.round_half_even("males / females", 1)}) END || ':1' AS gender_ratio,
    {sql.round_half_even("tenure")} AS avg_tenure,
    {sql.round_half_even("avg_tenure - " + sql.round_half_even("old_tenure"))} AS avg_tenure_change
FROM counts
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention over time for each monthly hire cohort."""
    return headcount.cohort_retention(
        read_table(spark, data_dir, "employees"), REPORT_MONTH
    )


COHORT_RETENTION_SQL = f"""
SELECT {sql.label("j")} AS cohort, date_diff('month', j, m)::INT AS months_since,
    count(*) AS cohort_size, count(*) FILTER (t = m) AS exits,
    count(*) FILTER (t IS NULL OR t > m) AS remaining, remaining / cohort_size AS retention
FROM (
    SELECT j, t, unnest(generate_series(j, {_REPORT_MONTH_SQL}, INTERVAL 1 MONTH))::DATE AS m
    FROM ({sql.SPELLS}) WHERE t IS NULL OR t >= j
)
GROUP BY j, m
"""


def headcount_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published months that need a rerun because late corrections change their counts."""
    employees = read_table(spark, data_dir, "employees")
    updates = read_table(spark, data_dir, "employee_updates")
    return headcount.headcount_restatement(employees, updates, REPORT_MONTH)


_PUBLISHED_MONTHS_SQL = sql.month_range(
    "(SELECT min(least(j, t)) FROM spells)", _REPORT_MONTH_SQL
)

HEADCOUNT_RESTATEMENT_SQL = f"""
SELECT month,
    coalesce(b.total_employees, 0) AS headcount_before,
    coalesce(a.total_employees, 0) AS headcount_after,
    coalesce(b.new_hires, 0) AS hires_before, coalesce(a.new_hires, 0) AS hires_after,
    coalesce(b.departures, 0) AS exits_before, coalesce(a.departures, 0) AS exits_after
FROM ({headcount_sql("employees", _PUBLISHED_MONTHS_SQL)}) b
FULL JOIN ({headcount_sql(f"({sql.CORRECTED_EMPLOYEES})", _PUBLISHED_MONTHS_SQL)}) a USING (month)
WHERE headcount_before <> headcount_after OR hires_before <> hires_after
    OR exits_before <> exits_after
"""


def diversity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gender, age and tenure counts as percentages of the active workforce."""
    employees = read_table(spark, data_dir, "employees")
    return diversity.diversity_shares(employees, FIRST_PERIOD, REPORT_MONTH)


DIVERSITY_SHARES_SQL = f"""
WITH counts AS ({diversity_sql("employees", FIRST_PERIOD, REPORT_MONTH)})
SELECT period, part.section AS dimension, part.category, part.employees,
    {sql.round_half_even("part.employees / whole.employees * 100", 1)} AS share_pct
FROM counts part JOIN counts whole USING (period)
WHERE part.section IN ('gender', 'age', 'tenure') AND whole.section = 'total'
"""


def department_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly gender distribution within each department."""
    employees = read_table(spark, data_dir, "employees")
    return diversity.department_gender_shares(employees, FIRST_PERIOD, REPORT_MONTH)


DEPARTMENT_GENDER_SHARES_SQL = f"""
SELECT period, department, category AS gender, employees,
    (sum(employees) OVER (PARTITION BY period, department))::BIGINT AS department_total,
    {sql.round_half_even("employees / department_total * 100", 1)} AS share_pct
FROM ({diversity_sql("employees", FIRST_PERIOD, REPORT_MONTH)}) WHERE section = 'department_gender'
"""
