"""Skew detection and salted joins for join keys without precomputed counts."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rosterlens.llm.tables import MEMBERS, SALT, member_count, part_count, part_size
from rosterlens.session import create_literal_df


@dataclass(frozen=True)
class SkewedKeys:
    """The total row count (``rows``) and the number of salt buckets per skewed key (``parts``).

    Each skewed key exceeds one partition, so there are fewer than ``part_count`` of them regardless
    of table size. They affect only partitioning, never the result of a join.
    """

    rows: int
    parts: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> Self:
        """Detect skew in the combined values of the bigint ``keys`` in one pass, ignoring nulls."""
        values = rows.select(explode(array(*keys)).alias("key")).dropna()
        key_counts = values.rollup("key").agg(member_count())
        sorted_counts = key_counts.orderBy(desc(MEMBERS), asc_nulls_first("key"))
        top_counts = dict(sorted_counts.take(part_count(rows.sparkSession) + 1))
        total = top_counts.pop(None, 0)
        size = part_size(rows.sparkSession, total)
        return cls(
            total,
            {key: math.ceil(n / size) for key, n in top_counts.items() if n > size},
        )

    def join(
        self,
        rows: DataFrame,
        right: DataFrame,
        key: str,
        spread_by: Sequence[Column | str],
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Join on ``key``, salting the skewed keys in ``rows`` with a hash of ``spread_by``.

        Matching rows of ``right`` are replicated to every salt bucket. ``hint`` sets the join
        strategy; by default Spark chooses it.
        """
        join_keys = [key]
        if self.parts:
            ddl = f"`{key}` bigint, _parts bigint"
            skew_df = broadcast(
                create_literal_df(rows.sparkSession, self.parts.items(), ddl)
            )
            n_buckets = coalesce("_parts", lit(1))
            salt = pmod(xxhash64(*spread_by), n_buckets)
            all_salts = explode(sequence(lit(0), n_buckets - 1))
            rows = rows.join(skew_df, key, "left").withColumn(SALT, salt).drop("_parts")
            right = (
                right.join(skew_df, key, "left")
                .withColumn(SALT, all_salts)
                .drop("_parts")
            )
            join_keys.append(SALT)
        return rows.join(right.hint(hint) if hint else right, join_keys, how).drop(SALT)


NO_SKEWED_KEYS = SkewedKeys(0, {})
