"""DuckDB SQL fragments shared by the ``*_SQL`` definitions. Months are represented as dates."""


def parse_month(column: str) -> str:
    """Build SQL that strictly parses a year-month string to its first day, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}')
        AND {column} NOT LIKE '0000%' THEN TRY_CAST({column} || '-01' AS DATE) END"""


def month_literal(month: str) -> str:
    """Return a SQL date literal for a month such as ``2025-11``."""
    return f"DATE '{month}-01'"


def label(month: str) -> str:
    """Build SQL that formats a date as ``YYYY-MM``."""
    return f"printf('%04d-%02d', year({month}), month({month}))"


def month_range(start_month: str, end_month: str) -> str:
    """Build a query with one row per month ``m`` in an inclusive range."""
    return f"SELECT unnest(generate_series({start_month}, {end_month}, INTERVAL 1 MONTH))::DATE AS m"


def round_half_even(value: str, decimals: int = 2) -> str:
    """Build SQL that rounds half to even, matching the reports."""
    return f"(round_even(({value})::DOUBLE * 1e{decimals}, 0) / 1e{decimals} + 0e0)"


def share(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that evaluates to 0 when the denominator is 0."""
    return f"(CASE WHEN ({denominator}) = 0 THEN 0e0 ELSE ({numerator}) / ({denominator}) END)"


def usable(number: str) -> str:
    """Build SQL that casts a number to double and replaces non-finite values with null."""
    return f"(CASE WHEN isfinite(({number})::DOUBLE) THEN ({number})::DOUBLE END)"


def at_open(month: str) -> str:
    """Build a predicate matching employees active at the start of the month."""
    return f"(j < {month} AND (t IS NULL OR t >= {month}))"


def employed_during(month: str) -> str:
    """Build a predicate matching employees active at any time during the month."""
    return f"(j <= {month} AND (t IS NULL OR t >= {month}))"


def at_close(month: str) -> str:
    """Build a predicate matching employees active at the end of the month."""
    return f"(j <= {month} AND (t IS NULL OR t > {month}))"


def spells_query(table: str) -> str:
    """Build a query that adds the joining month ``j`` and termination month ``t`` to ``table``."""
    return f"""SELECT *, {parse_month("joining_month_year")} AS j,
        {parse_month("termination_month_year")} AS t FROM {table}"""


SPELLS = spells_query("employees")

FULL_MONTH_RANGE = month_range(
    "(SELECT min(j) FROM spells)", "(SELECT max(greatest(j, t)) FROM spells)"
)

AGE_BAND = """CASE WHEN age < 26 THEN '18-25' WHEN age < 36 THEN '26-35'
    WHEN age < 46 THEN '36-45' WHEN age < 56 THEN '46-55' ELSE '56+' END"""

TENURE_BAND = """CASE WHEN years_at_company < 1 THEN '<1' WHEN years_at_company < 3 THEN '1-3'
    WHEN years_at_company < 5 THEN '3-5' WHEN years_at_company < 10 THEN '5-10' ELSE '10+' END"""

LABEL = "(CASE WHEN attrition = 'Yes' THEN 1 ELSE 0 END)"

SCORED_EMPLOYEES = f"""SELECT employees.*, probability AS p, {LABEL} = 1 AS leaver
    FROM employees JOIN outside_scores USING (employee_id)
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1"""

CORRECTED_EMPLOYEES = """
    SELECT *, NULL::BIGINT AS last_update_id FROM employees
    WHERE employee_id NOT IN (SELECT employee_id FROM employee_updates)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted), update_id AS last_update_id
    FROM employee_updates
    QUALIFY NOT is_deleted AND
        row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) = 1"""
