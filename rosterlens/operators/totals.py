"""Helpers for adding global aggregates to every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def with_totals(rows: DataFrame, source: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all of ``source`` to every row.

    They are computed once, as a scalar subquery, so ``rows`` is neither joined nor shuffled.
    """
    totals = source.agg(struct(*alias_columns(**aggregates))).scalar()
    return rows.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")
