"""Strict RFC 4180 parsing and validation of CSV text.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``NaN`` or ``1e3``. Ingestion
must report these to the sender instead, so it parses and validates records with these expressions.
All regex quantifiers are possessive, which keeps matching time linear in the field length.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"

# Number format with enough decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339

INTEGER = "-?[0-9]++"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def record_pattern(field_patterns: Iterable[str | None]) -> str:
    """Build a record regex where each field is empty or matches its pattern (any text if None)."""
    return ",".join(
        f"(?:{pattern})?+" if pattern else _FIELD for pattern in field_patterns
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields; null if the quoting is malformed."""
    tokens = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    unquoted_case = when(~record.contains('"'), split(record, ","))
    return unquoted_case.when(
        is_full_match(record, _RECORD), transform(tokens, _unquote)
    )


def has_unpaired_quote(line: Column) -> Column:
    """Return whether the line contains an odd number of double quotes."""
    return regexp_count(line, lit('"')) % 2 == 1


def separator_count(record: Column) -> Column:
    """Count the field delimiters in a record; null if the quoting is malformed."""
    field_count = regexp_count(concat(record, lit(",")), lit(f"{_FIELD},"))
    return when(is_full_match(record, _RECORD), field_count - 1)


def plain_decimal(number: Column) -> Column:
    """Format a finite double without scientific notation; the result round-trips exactly."""
    text = number.cast("string")
    fixed_point = call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))
    return when(text.contains("E"), fixed_point).otherwise(text)


def _unquote(token: Column) -> Column:
    unescaped = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"'), unescaped).otherwise(token)
