"""Calendar months encoded as integers: ``year * 12 + month - 1``.

Month numbers reduce intervals to integer arithmetic and are independent of time zones. Years range
from 0001 to 9999, so a table with one row per month never exceeds 120,000 rows for any input.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, make_date, sequence, when

_MONTH_PATTERN = "(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])"

MIN_MONTH_SENTINEL = 0
MAX_MONTH_SENTINEL = 10_000 * 12


def month_number(text: str) -> int:
    """Parse a string such as ``"2025-11"`` into a month number."""
    if not re.fullmatch(_MONTH_PATTERN, text):
        raise ValueError(f"{text!r} is not a month of the form YYYY-MM")
    year, month = text.split("-")
    return int(year) * 12 + int(month) - 1


def month_text(month: int) -> str:
    """Format a month number as ``YYYY-MM``; the inverse of ``month_number``."""
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def month_range(start_month: str, end_month: str) -> tuple[int, int]:
    """Validate an inclusive month range and return its start and end month numbers."""
    start = month_number(start_month)
    end = month_number(end_month)
    if start > end:
        raise ValueError(
            f"the first month {start_month} lies after the last month {end_month}"
        )
    return start, end


def year_start_month(month: int) -> int:
    """Return the month number of January in the same year as ``month``."""
    return month - month % 12


def is_month(text: Column) -> Column:
    """Check whether the entire string matches ``YYYY-M`` or ``YYYY-MM`` in ASCII digits."""
    return text.rlike(rf"\A{_MONTH_PATTERN}\z")


def parse_month(text: Column) -> Column:
    """Parse strings into month numbers. Padded, empty or invalid input gives null, not an error."""
    year = text.substr(1, 4).cast("int")
    month = text.substr(6, 2).cast("int")
    return when(is_month(text), year * 12 + month - 1)


def format_month(month: Column) -> Column:
    """Format a month number column as ``YYYY-MM``."""
    year, month_of_year = (part.cast("string") for part in _year_and_month(month))
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month_of_year, 2, "0"))


def first_day(month: Column) -> Column:
    """Convert a month number to the date of the first day of that month."""
    return make_date(*_year_and_month(month), lit(1))


def month_sequence(start_month: Column, end_month: Column) -> Column:
    """Return the months in an inclusive range, or null (which explodes to no rows) if reversed."""
    return when(start_month <= end_month, sequence(start_month, end_month))


def _year_and_month(month: Column) -> tuple[Column, Column]:
    return (month / 12).cast("int"), (month % 12 + 1).cast("int")
