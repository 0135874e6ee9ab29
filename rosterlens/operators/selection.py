"""Exact medians and other order statistics of whole columns, without sorting or shuffling values.

The first pass builds a fixed-size histogram of each column. Later passes subdivide only the bucket
containing the target rank until it holds a single value, which takes one or two more passes for
most data. Only bucket summaries leave the tasks, so ties and skew add no cost.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    stddev_pop,
    when,
)

# SQL expressions for the initial buckets, non-decreasing in ``value`` and with at most 8,193
# results: one for doubles of any magnitude, one for bigints uniform over their whole range.
ANY_MAGNITUDE = (
    "cast(signum(value) * (1 - 1 / (1 + sqrt(sqrt(abs(value))))) * 4096 AS int)"
)
HASHES = "shiftright(value, 56)"

PARTS_PER_BUCKET = 16_384


class Bucket(NamedTuple):
    """Summary statistics for a value range; ``low`` and ``high`` are its observed min and max."""

    low: float
    high: float
    size: int
    mean: float
    deviation: float


class Distributions:
    """Histograms of several columns of one numeric type, whose values must be null or finite.

    Columns are addressed by index. ``rows`` is read once per pass. With ``folds``, each row needs a
    ``fold`` below that number, and the columns are repeated for each fold with that fold held out.
    This takes no extra passes, since the buckets of the other folds are simply merged.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[Column],
        buckets: str = ANY_MAGNITUDE,
        folds: int | None = None,
    ):
        self._rows = rows
        self._columns = []
        self._buckets = []
        self.nulls = []
        fold = col("fold") if folds else lit(-1)
        values = posexplode(array(*columns)).alias("at", "value")
        summaries = _summarise(
            rows.select(fold.alias("fold"), values), expr(buckets), "fold"
        )
        for held_out in range(folds or 1):
            histograms, null_counts = _buckets_by_column(
                [s for s in summaries if s[0] != held_out], len(columns)
            )
            self._columns += [when(fold != held_out, column) for column in columns]
            self._buckets += histograms
            self.nulls += null_counts
        self.counts = [
            sum(bucket.size for bucket in histogram) for histogram in self._buckets
        ]

    def summary(self, col_idx: int, fill: float | None = None) -> Bucket:
        """Summarise a non-empty column as one bucket, imputing nulls with ``fill`` if given."""
        buckets = list(self._buckets[col_idx])
        if fill is not None and self.nulls[col_idx]:
            buckets.append(Bucket(fill, fill, self.nulls[col_idx], fill, 0.0))
        return _merge_buckets(buckets)

    def medians(self) -> list[float | None]:
        """Return each column's median (the middle two averaged if even), or None if it is empty."""
        median_ranks = {
            col_idx: ((n + 1) // 2, n // 2 + 1)
            for col_idx, n in enumerate(self.counts)
            if n
        }
        values = self.values_at(
            (col_idx, rank) for col_idx, ranks in median_ranks.items() for rank in ranks
        )
        medians = [None] * len(self.counts)
        for col_idx, ranks in median_ranks.items():
            lower, upper = (values[col_idx, rank] for rank in ranks)
            medians[col_idx] = lower if lower == upper else lower / 2 + upper / 2
        return medians

    def values_at(
        self, targets: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the order statistic for each (column index, 1-based rank) pair."""
        searches = {
            (col_idx, rank): _locate_rank(self._buckets[col_idx], rank)
            for col_idx, rank in targets
        }
        while unresolved := [
            key
            for key, (candidate, _) in searches.items()
            if candidate.low < candidate.high
        ]:
            sub_buckets = self._divide(
                sorted({(key[0], searches[key][0]) for key in unresolved})
            )
            for key in unresolved:
                bucket, rank = searches[key]
                searches[key] = _locate_rank(sub_buckets[key[0], bucket], rank)
        return {key: bucket.low for key, (bucket, _) in searches.items()}

    def _divide(
        self, buckets: list[tuple[int, Bucket]]
    ) -> dict[tuple[int, Bucket], list[Bucket]]:
        columns = array(*(self._columns[col_idx] for col_idx, _ in buckets))
        values_df = self._rows.select(posexplode(columns).alias("at", "value"))
        value, bucket_idx = col("value"), col("at")
        low = lit([bucket.low for _, bucket in buckets])[bucket_idx]
        high = lit([bucket.high for _, bucket in buckets])[bucket_idx]
        sub_bucket_id = floor((value - low) / (high - low) * PARTS_PER_BUCKET)
        summaries = _summarise(
            values_df.filter(value.between(low, high)), sub_bucket_id
        )
        sub_buckets, _ = _buckets_by_column(summaries, len(buckets))
        return dict(zip(buckets, sub_buckets, strict=True))


def _summarise(values_df: DataFrame, bucket: Column, *group_cols: str) -> list[Row]:
    aggregates = (
        F.min("value"),
        F.max("value"),
        count("*"),
        avg("value"),
        stddev_pop("value"),
    )
    return values_df.groupBy(*group_cols, "at", bucket).agg(*aggregates).collect()


def _buckets_by_column(
    summaries: list[Row], num_columns: int
) -> tuple[list[list[Bucket]], list[int]]:
    """Return each column's buckets in ascending order, and each column's null count."""
    partials = [defaultdict(list) for _ in range(num_columns)]
    null_counts = [0] * num_columns
    for *_, col_idx, bucket_id, low, high, size, mean, stddev in summaries:
        if low is None:
            null_counts[col_idx] += size
            continue
        # Clamp both moments using the bucket bounds, so they stay finite if their sums overflow.
        moments = (min(high, max(low, mean)), min(high / 2 - low / 2, stddev))
        partials[col_idx][bucket_id].append(Bucket(low, high, size, *moments))
    return [
        sorted(map(_merge_buckets, by_bucket.values())) for by_bucket in partials
    ], null_counts


def _merge_buckets(parts: Sequence[Bucket]) -> Bucket:
    low = min(part.low for part in parts)
    high = max(part.high for part in parts)
    size = sum(part.size for part in parts)
    if low == high:
        return Bucket(low, high, size, low, 0.0)
    mean = math.fsum(part.mean * (part.size / size) for part in parts)
    weighted_deviations = (
        math.sqrt(part.size / size) * math.hypot(part.deviation, part.mean - mean)
        for part in parts
    )
    return Bucket(low, high, size, mean, math.hypot(*weighted_deviations))


def _locate_rank(buckets: Sequence[Bucket], rank: int) -> tuple[Bucket, int]:
    """Return the bucket containing ``rank``, and the rank within that bucket.

    The first and last ranks of a bucket resolve to a single-value bucket holding its min or max.
    """
    cumulative_counts = [0, *accumulate(bucket.size for bucket in buckets)]
    index = bisect_left(cumulative_counts, rank) - 1
    bucket = buckets[index]
    local_rank = rank - cumulative_counts[index]
    bound = {1: bucket.low, bucket.size: bucket.high}.get(local_rank)
    return (
        (bucket, local_rank)
        if bound is None
        else (Bucket(bound, bound, 1, bound, 0.0), 1)
    )
