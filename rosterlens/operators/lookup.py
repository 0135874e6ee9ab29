"""Joins on potentially skewed keys against lookup tables that grow with the data."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from rosterlens.operators.totals import with_totals
from rosterlens.session import checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Estimated hash table size of a lookup row with a few numeric columns (key excluded), and of an id.
_LOOKUP_ROW_BYTES = 64
_ID_BYTES = 32
_DOUBLE_BYTES = 8

_MOST_RANGES = 32
_RANGE_CELL_BITS = 10


def lookup_size(key: str) -> Column:
    """Return an aggregate that estimates the in-memory bytes of a lookup table keyed on ``key``."""
    key_bytes = octet_length(col(key).cast("string"))
    return coalesce(F.sum(key_bytes.cast("bigint") + _LOOKUP_ROW_BYTES), lit(0))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str = "employee_id",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``lookup``, a table of numeric columns with at most one row per ``key``.

    The lookup is broadcast if it is small enough; its size is estimated unless ``lookup_bytes`` is
    given. Otherwise both sides are shuffled, and skewed keys are salted using the unique
    ``spread_by`` column to distribute their rows across tasks.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(lookup_size(key)).first()[0]
    if lookup_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), key, "left")
    return _salted_join(rows, lookup, key, spread_by, "left")


def filter_by_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Semi-join employee rows to the distinct ``groups`` on ``key``, by broadcast or salting."""
    keys = groups.select(key)
    if keys.agg(lookup_size(key)).first()[0] <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(keys), key, "left_semi")
    return _salted_join(rows, keys, key, "employee_id", "left_semi")


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, key: str = "employee_id"
) -> DataFrame:
    """Keep rows whose bigint ``key`` is in ``ids``, broadcasting ``ids`` if it is small."""
    return rows.join(_broadcast_if_small(ids.select(key)), key, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame, key: str = "employee_id") -> DataFrame:
    """Drop rows whose bigint ``key`` is in ``ids``, broadcasting ``ids`` if it is small."""
    return rows.join(_broadcast_if_small(ids.select(key)), key, "left_anti")


def flag_ids(
    rows: DataFrame, ids: DataFrame, name: str, key: str = "employee_id"
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the bigint ``key`` is in ``ids``.

    ``ids`` must be distinct. If it is small, it is broadcast to avoid a shuffle.
    """
    flags = _broadcast_if_small(ids.select(key)).withColumn(name, lit(True))
    return rows.join(flags, key, "left").fillna({name: False})


def id_range_filter(ids: DataFrame, key: str = "employee_id") -> Column:
    """Build a predicate on the bigint ``key`` from a few ranges that together cover all ``ids``.

    The ranges exclude the largest gaps between ids. Unlike a join, the predicate is pushed down to
    the scan, which can then skip most of any file sorted by the key.
    """
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(key, max((max_id - min_id).bit_length() - _RANGE_CELL_BITS, 0))
    buckets = ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    _, mins, maxes = zip(*sorted(buckets), strict=True)
    splits = nlargest(
        _MOST_RANGES - 1, range(1, len(buckets)), lambda i: mins[i] - maxes[i - 1]
    )
    spans = pairwise([0, *sorted(splits), len(buckets)])
    ranges = (
        f"({key} >= {mins[start]}L AND {key} <= {maxes[end - 1]}L)"
        for start, end in spans
    )
    return expr(" OR ".join(ranges))


def join_hint(rows: int, doubles: int) -> str:
    """Choose a join hint from the lookups' total number of ``rows`` and of ``doubles`` in arrays.

    An explicit hint is needed because Spark's size estimates ignore array lengths.
    """
    estimated_bytes = rows * _LOOKUP_ROW_BYTES + doubles * _DOUBLE_BYTES
    return "broadcast" if estimated_bytes <= BROADCAST_LIMIT_BYTES else "merge"


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() * _ID_BYTES <= BROADCAST_LIMIT_BYTES else ids


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str
) -> DataFrame:
    skewed_keys = broadcast(_find_skewed_keys(rows, key))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key_hash", xxhash64(key)).join(
            skewed_keys, "_key_hash", "left"
        )
        return joined.fillna({"_parts": 1}).drop("_key_hash")

    row_salt = pmod(xxhash64(spread_by), col("_parts"))
    all_salts = explode(sequence(lit(0), col("_parts") - 1))
    salted_rows = with_salt_count(rows).withColumn("_salt", row_salt).drop("_parts")
    replicated_lookup = (
        with_salt_count(lookup).withColumn("_salt", all_salts).drop("_parts")
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _find_skewed_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the hash of each skewed key, including null, and the number of salt buckets it needs.

    A key is skewed if its row count exceeds a quarter of the average shuffle partition size, so
    there are fewer than four skewed keys per shuffle partition.
    """
    n_buckets = 4 * get_shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(xxhash64(key).alias("_key_hash")).count()
    n_salts = ceil(col("count") / col("all_rows") * n_buckets).alias("_parts")
    salt_counts = with_totals(counts, counts, all_rows=F.sum("count")).select(
        "_key_hash", n_salts
    )
    return checkpoint(salt_counts.filter(col("_parts") > 1))
