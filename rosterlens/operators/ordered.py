"""Row numbers and running totals over a sort order, without a single-partition window.

Rows are range-partitioned on the sort order. The boundaries are sampled from the data, so a skewed
group or value range simply spans more partitions. Order-dependent work runs within each partition,
and only one summary per partition is combined across them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from rosterlens.functions.literals import constant
from rosterlens.operators.lookup import join_lookup
from rosterlens.session import checkpoint

SLICE = "_slice"
POSITION = "_place"

# Number of low bits in which monotonically_increasing_id stores a row's position in its partition.
_POSITION_BITS = 33


def range_partition(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order`` and add ``SLICE``, a partition ID non-decreasing in that order.

    Each evaluation resamples the boundaries, so checkpoint the result before reading it twice.
    """
    return rows.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())


def range_partition_sorted(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Apply ``range_partition`` and add each row's 0-based ``POSITION`` in its sorted partition.

    This needs no additional shuffle.
    """
    position = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    return (
        range_partition(rows, *order)
        .sortWithinPartitions(*order)
        .withColumn(POSITION, position)
    )


def with_group_positions(
    rows: DataFrame, group_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order`` within each group, and ``group_size``.

    ``group_col`` must not contain nulls. A large group spans as many partitions as it needs.
    """
    partitioned = checkpoint(range_partition_sorted(rows, group_col, *order))
    partitioned = partitioned.withColumn("_part", struct(group_col, SLICE)).drop(SLICE)
    partition_stats = partitioned.groupBy("_part").agg(
        count("*").alias("rows"), F.min(POSITION).alias("first")
    )
    group_window = Window.partitionBy(col("_part")[group_col])
    offset = (
        exclusive_running_sum("rows", group_window.orderBy("_part")) + 1 - col("first")
    ).alias("place")
    offsets = partition_stats.select(
        "_part", offset, F.sum("rows").over(group_window).alias("group_size")
    )
    joined = join_lookup(partitioned, checkpoint(offsets), "_part", spread_by=POSITION)
    return joined.withColumn("place", col("place") + col(POSITION)).drop(
        "_part", POSITION
    )


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def with_exclusive_running_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **value_cols: str
) -> DataFrame:
    """Add a per-group exclusive running sum for each ``output_name=input_column`` keyword.

    ``order`` must have no ties, and the ``within`` grouping columns must not contain nulls.
    """
    partitioned = checkpoint(range_partition(rows, *within, *order))
    subtotals = partitioned.groupBy(*within, SLICE).agg(
        *(F.sum(v).alias(n) for n, v in value_cols.items())
    )
    group_window = Window.partitionBy(*within).orderBy(SLICE)
    offsets = subtotals.withColumns(
        {name: exclusive_running_sum(name, group_window) for name in value_cols}
    )
    local_window = Window.partitionBy(*within, SLICE).orderBy(*order)
    sums = {
        name: col(name) + exclusive_running_sum(value, local_window)
        for name, value in value_cols.items()
    }
    return partitioned.join(offsets, [*within, SLICE]).withColumns(sums).drop(SLICE)


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers across all rows. ``order`` must have no ties."""
    sorted_df = range_partition(rows, *order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_stats = (
        partitioned.groupBy(SLICE).agg(count("*"), F.min(output_col)).collect()
    )
    offsets, next_number = [], 1
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets += [next_number - first_id] * (partition_id + 1 - len(offsets))
        next_number += row_count
    offset = constant(offsets, "array<bigint>")[col(SLICE)]
    return partitioned.withColumn(output_col, col(output_col) + offset).drop(SLICE)
