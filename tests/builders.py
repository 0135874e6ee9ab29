"""Test data builders. All employees and malformed text here are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlens.schema import (
    DOUBLE,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_CSV_HEADERS,
    EMPLOYEE_TYPES,
    MONTH_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
)

CSV_HEADER = ",".join(EMPLOYEE_CSV_HEADERS.values())
START_TIME = datetime(2025, 12, 1, tzinfo=UTC)

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\nthree\n\nlines\n",
    "dos\r\nbreak",
    "mac\rbreak",
    "pasted record:\n" + ",".join("x" * 31) + "\nend",
    "#hash",
    "tab\t",
    "\x00nul",
    "\ufeffmark",
    '""',
    "null",
    "NaN",
    "__MISSING__",
    "Café",
    "Café",
    "\U0001f600",
    "～",
)
EDGE_CASE_MONTHS = (
    "",
    "2021-3",
    "2021/03",
    "03-2021",
    "2021-13",
    "2021-00",
    "0000-05",
    "2021-03-15",
    "2021-03 ",
    "2021-03\n",
    "٢٠٢١-03",
    "tbc",
    "2027-02",
)

_EMPLOYEE_DEFAULTS = {
    "full_name": "Ansa Verlo",
    "age": 30,
    "gender": "Female",
    "marital_status": "Married",
    "attrition": "No",
    "base_pay": 900.0,
    "department": "Sales",
    "team_size": 6,
    "contract_type": "Permanent",
    "distance_from_home_km": 8,
    "highest_education_level": "Diploma",
    "education_field": "History",
    "job_role": "Clerk",
    "no_of_companies_worked": 2,
    "work_experience_years": 9,
    "overtime_done": "No",
    "leaves_taken_last_year": 8,
    "avg_hours_worked_per_month": 176.0,
    "percent_salary_hike": 8.0,
    "bonus_percent": 5.0,
    "engagement_score": 3.5,
    "performance_rating": 3.0,
    "count_courses_done_last_year": 1,
    "years_at_company": 4,
    "years_in_current_role": 2,
    "years_since_last_promotion": 1,
    "years_with_current_manager": 2,
    "manager_id": "M1",
    "joining_month_year": "2021-01",
    "termination_month_year": None,
}


def employee(employee_id, **changes):
    """Build an employee record from the defaults, overridden by ``changes``."""
    return {"employee_id": employee_id, **_EMPLOYEE_DEFAULTS, **changes}


def update(
    update_id, employee_id, hour, delay=timedelta(0), is_deleted=False, **changes
):
    """Build an update record with an event time ``hour`` hours after ``START_TIME``."""
    changed_at = START_TIME + timedelta(hours=hour)
    timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
    record = employee(employee_id, **changes)
    return {"update_id": update_id, **timestamps, "is_deleted": is_deleted, **record}


def csv_line(person):
    """Serialize an employee as one RFC 4180 record without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([person[column] for column in EMPLOYEE_COLUMNS])
    return buffer.getvalue().removesuffix("\r\n")


def make_line_rows(lines, file_name="staff.csv"):
    return [
        {
            "line_id": line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, rows, table_name="employees"):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_parquet_file(directory, table_name, rows):
    """Write ``rows`` as a new Parquet part file in ``directory``."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    part = len(list(Path(directory).iterdir()))
    pq.write_table(
        make_arrow_table(table_name, rows), Path(directory, f"part-{part:04d}.parquet")
    )


def write_tables(data_dir, tables):
    """Write three Parquet files per table under ``data_dir``; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for part in range(3):
            append_parquet_file(
                Path(data_dir, f"{table_name}.parquet"),
                table_name,
                tables.get(table_name, [])[part::3],
            )
    return str(data_dir)


def make_edge_case_tables(seed, size=400):
    """Generate tables with nulls, ties, edge-case strings, invalid numbers and skewed keys."""
    rng = random.Random(seed)
    ids = [*range(1, size - 1), -7, 2**40]
    scores = (0.0, 0.1, 0.29, 0.3, 0.5, 0.57, 0.6, 0.9, 1.0, -1.0, 55.0, math.nan, None)
    return {
        "employees": [
            _make_edge_case_employee(rng, employee_id) for employee_id in ids
        ],
        "new_joiners": [
            _make_edge_case_employee(rng, 10_000 + offset) for offset in range(60)
        ],
        "employee_updates": _make_edge_case_updates(rng, size),
        "employee_lines": _make_edge_case_lines(rng, size),
        "outside_scores": [
            {
                "employee_id": n,
                "probability": rng.choice([rng.random(), rng.choice(scores)]),
            }
            for n in range(20, size + 20)
        ],
        "manager_offsets": [
            {
                "manager_id": f"M{n}",
                "risk_offset": rng.choice([rng.gauss(), 0.2, None, math.inf]),
            }
            for n in range(1, 40, 2)
        ],
    }


def _make_edge_case_employee(rng, employee_id):
    def random_month(min_year):
        return f"{rng.randint(min_year, 2025)}-{rng.randint(1, 12):02d}"

    is_terminated = rng.random() < 0.35
    record = employee(
        employee_id,
        gender=rng.choice(["Male", "Male", "Female", "MALE", "female", "Other"]),
        attrition="Yes" if is_terminated else "No",
        department=rng.choice(["Sales", "Sales", "Sales ", "Legal, Risk", "Stores"]),
        contract_type=rng.choice(["Permanent", "Contract", "contract"]),
        overtime_done=rng.choice(["Yes", "No", "yes"]),
        manager_id=f"M{rng.choice([1, rng.randint(1, 40)])}",
        joining_month_year=random_month(rng.choice([2018, 2024])),
        termination_month_year=random_month(2023) if is_terminated else None,
    )
    for column in EMPLOYEE_COLUMNS[1:]:
        if EMPLOYEE_TYPES[column] == TEXT:
            edge_cases = (
                EDGE_CASE_MONTHS if column in MONTH_COLUMNS else EDGE_CASE_TEXTS
            )
        elif EMPLOYEE_TYPES[column] == DOUBLE:
            record[column] = round(record[column] * rng.uniform(0.5, 1.5), 1)
            edge_cases = (math.nan, math.inf, -math.inf, 0.0, -1.0)
        else:
            record[column] = rng.randint(0, record[column] * 3)
            edge_cases = (0, -1, 125)
        if rng.random() < 0.05:
            record[column] = rng.choice(
                [None, rng.choice(edge_cases), rng.choice(edge_cases)]
            )
    return record


def _make_edge_case_updates(rng, size):
    updates = []
    for update_id in range(size):
        record = _make_edge_case_employee(
            rng, rng.choice([1, *rng.sample(range(1, size + 30, 4), 2)])
        )
        if rng.random() < 0.7:
            record |= {"department": "Sales", "job_role": None, "manager_id": "M1"}
        delay = timedelta(
            hours=rng.choice([0, 24, 200]), microseconds=rng.randint(0, 1)
        )
        timing = {"hour": rng.randint(0, 150), "delay": delay}
        updates.append(
            update(update_id, is_deleted=rng.random() < 0.15, **timing, **record)
        )
    updates += rng.choices(updates, k=size // 10)
    rng.shuffle(updates)
    return updates


def _make_edge_case_lines(rng, size):
    edge_case_numbers = (
        "forty",
        "8%",
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "2147483648",
        "-0",
        "007",
        "1\n",
    )
    lines = []
    for _ in range(size):
        record = _make_edge_case_employee(
            rng, rng.choice([1, *rng.sample(range(size), 2)])
        )
        if rng.random() < 0.15:
            record[rng.choice(["employee_id", "age", "base_pay"])] = rng.choice(
                edge_case_numbers
            )
        line = csv_line(record)
        malformed_lines = (
            None,
            "",
            CSV_HEADER,
            line[: len(line) // 2],
            line + ",extra",
            line.replace(",", ";"),
            line.replace("Ansa", 'An"sa'),
            line.replace("Ansa Verlo", '"Ansa" Verlo'),
            csv_line(record | {"employee_id": None}),
            '""' + csv_line(record | {"employee_id": None}),
        )
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.2 else line)
    return [
        row | {"file_name": rng.choice("aab") + ".csv"} for row in make_line_rows(lines)
    ]
