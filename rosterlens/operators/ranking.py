"""Top-N selection and deduplication without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, pmod, row_number, struct, xxhash64

from rosterlens.session import get_shuffle_partitions


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    limit: int,
    key: str = "employee_id",
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank``; lowest ``key`` wins ties.

    Spark limits every input partition to ``limit`` rows per group before the shuffle, so a huge
    group costs no more than a small one. This only applies up to ``windowGroupLimitThreshold``;
    larger limits are first applied within salted subgroups.
    """
    if limit < 1:
        raise ValueError(f"a list needs at least one entry, not {limit}")

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(order, key)
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, *group_cols, pmod(xxhash64(key), lit(get_shuffle_partitions(spark)))
        )
    return rank_and_limit(df, *group_cols)


def top_overall(
    df: DataFrame, order: Column, limit: int, key: str = "employee_id"
) -> DataFrame:
    """Return the top ``limit`` rows overall with a 1-based ``rank``; lowest ``key`` wins ties."""
    rank = row_number().over(Window.orderBy(order, key))
    return df.orderBy(order, key).limit(limit).withColumn("rank", rank)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order``.

    This is an aggregation, so even a skewed key shuffles only one row per input partition.
    """
    value_cols = [name for name in df.columns if name not in key]
    last_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return df.groupBy(*key).agg(last_row).select(*key, "_last.*")
