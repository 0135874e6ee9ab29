"""Helpers for building and flattening nested report documents.

Documents contain only aggregates and short ranked lists, never a row for every employee.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, sort_array, struct


def build_struct(fields: Mapping[str, str]) -> Column:
    """Build a struct from a mapping of field names to source columns."""
    return struct(*(col(column).alias(field) for field, column in fields.items()))


def flatten_struct(struct_column: str, fields: Mapping[str, str]) -> list[Column]:
    """Extract struct fields under their source column names; the inverse of ``build_struct``."""
    return [col(struct_column)[field].alias(column) for field, column in fields.items()]


def collect_sorted_list(order_by: str, element: Column) -> Column:
    """Aggregate a group's elements into an array sorted by the ``order_by`` column."""
    return sort_array(collect_list(struct(order_by, element.alias("element"))))[
        "element"
    ]
