"""MinHash LSH bucketing of lines, using only Spark SQL expressions.

Shingles are sliced from UTF-16, which allows constant-time access by offset. A line shorter than
the shingle size is treated as a single shingle.

Higher-order array functions are interpreted, so signatures are computed with code-generated
aggregates over one row per shingle. Those rows are never shuffled, because the lines are stored in
a table bucketed by ``run``.
"""

import random
from functools import reduce
from itertools import zip_longest
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from rosterlens.llm.crowds import SkewedKeys
from rosterlens.llm.tables import default_setting, materialise, materialise_bucketed
from rosterlens.session import create_literal_df, get_shuffle_partitions

# Sample one in this many lines to detect skewed buckets. This only affects partitioning.
CROWD_STRIDE = 64

_RUN_BITS = 11
_LENDERS = 8
_LOW_HALF = (1 << 32) - 1
_FAST_GROUPS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def assign_node_ids(lines: DataFrame) -> DataFrame:
    """Materialise the lines with a unique ``node`` id, bucketed by ``run`` (a range of ids)."""
    with_ids = lines.withColumn("node", monotonically_increasing_id())
    with_runs = with_ids.withColumn("run", shiftright("node", _RUN_BITS))
    return materialise_bucketed(
        with_runs, "run", 2 * get_shuffle_partitions(lines.sparkSession), "lines"
    )


def shingles(line: Column, chars: int) -> Column:
    """Return all shingles of a line as 64-bit hashes."""

    def hash_shingles(wide: Column) -> Column:
        return transform(
            _shingle_offsets(wide, chars),
            lambda start: _hash_shingle(wide, start, chars),
        )

    # Binding the line to a lambda argument encodes it once instead of once per shingle.
    return transform(array(_encode_utf16(line)), hash_shingles)[0]


def band_buckets(lines: DataFrame, chars: int, bands: int, band_rows: int) -> DataFrame:
    """Return ``(node, bucket)`` for each LSH band of the lines from ``assign_node_ids``.

    Uses one-permutation MinHash: each shingle is hashed once into one of ``bands * band_rows``
    bins, and each bin keeps its minimum hash. An empty bin is densified from the first non-empty
    of a few donor bins. If those are also empty, it matches every line where the same holds, so
    no pair's collision probability is reduced. An entirely empty band produces no bucket.
    """
    signatures = _minhash_signatures(lines, chars, bands, band_rows)
    per_band = signatures.withColumn("band", explode(lit(list(range(bands)))))
    values = {f"value{row}": _densified_bin(row, bands) for row in range(band_rows)}
    is_non_empty = reduce(add, map(col, values)) > 0
    bucket = explode(when(is_non_empty, array(xxhash64("band", *values))))
    return per_band.withColumns(values).select("node", bucket.alias("bucket"))


def bucket_pivot_pairs(
    lines: DataFrame, chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for the non-pivot members of multi-member buckets.

    Nearly all buckets are singletons, so the keys are shuffled only once. Skewed buckets get a
    precomputed pivot and are salted across tasks. Buckets that contain only the same two nodes are
    deduplicated.
    """
    spark = lines.sparkSession
    sampled_lines = lines.filter(pmod(xxhash64("node"), lit(CROWD_STRIDE)) == 0)
    skewed_buckets = _find_skewed_buckets(
        materialise(band_buckets(sampled_lines, chars, bands, band_rows), "buckets")
    )
    keys = band_buckets(lines, chars, bands, band_rows)
    partition_cols = [col("bucket")]
    skew_pivot = lit(None)
    if skewed_buckets:
        skew_lookup = create_literal_df(
            spark, skewed_buckets, "bucket bigint, parts bigint, hub bigint"
        )
        salt = pmod(xxhash64("node"), "parts").alias("part")
        keys = keys.join(broadcast(skew_lookup), "bucket", "left").select(
            "bucket", "node", "hub", salt
        )
        partition_cols = [*partition_cols, col("part")]
        skew_pivot = col("hub")
    bucket_window = Window.partitionBy(*partition_cols)
    pivot = coalesce(skew_pivot, F.min("node").over(bucket_window))
    is_pair = skew_pivot.isNull() & (count("*").over(bucket_window) == 2)
    members = keys.select(
        "bucket", "node", pivot.alias("pivot"), is_pair.alias("is_pair")
    )
    bucket = when(col("is_pair"), xxhash64("node", "pivot")).otherwise(col("bucket"))
    pivot_pairs = members.filter("node != pivot").select(
        bucket.alias("bucket"), "node", "pivot"
    )
    # Each task has one group per line and band, exceeding the fast hash map's default capacity.
    with default_setting(spark, _FAST_GROUPS, "20"):
        return materialise(pivot_pairs.distinct(), "members")


def _find_skewed_buckets(keys: DataFrame) -> list[tuple[int, int, int]]:
    """Return ``(bucket, salt count, pivot node)`` for each bucket too large for one task."""
    salt_counts = SkewedKeys.of(keys, "bucket").parts
    if not salt_counts:
        return []
    pivots = (
        keys.filter(col("bucket").isin(*salt_counts))
        .groupBy("bucket")
        .agg(F.min("node"))
    )
    return [(bucket, salt_counts[bucket], pivot) for bucket, pivot in pivots.collect()]


def _encode_utf16(line: Column) -> Column:
    return encode(line.cast("string"), "UTF-16BE")


def _shingle_offsets(wide: Column, chars: int) -> Column:
    return sequence(lit(1), greatest(length(wide) - 2 * chars + 1, lit(1)), lit(2))


def _hash_shingle(wide: Column, start: Column, chars: int) -> Column:
    return xxhash64(substring(wide, start, 2 * chars))


def _minhash_signatures(
    lines: DataFrame, chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Compute each node's MinHash signature as the arrays ``rows0``, ``rows1`` and so on.

    Each array packs two rows of bins into one bigint per band. A bin is 32 bits: the high bit is
    set if the bin is non-empty, and the remaining bits hold its minimum hash.
    """
    wide = col("wide")
    encoded = lines.select("run", "node", _encode_utf16(col("text")).alias("wide"))
    offsets = encoded.withColumn("start", explode(_shingle_offsets(wide, chars)))
    hashes = offsets.select(
        "run", "node", _hash_shingle(wide, col("start"), chars).alias("hash")
    )
    binned_hashes = hashes.selectExpr(
        "run",
        f"node * {bands} + shiftright(shiftrightunsigned(hash, 48) * {bands}, 16) AS cell",
        f"shiftright((shiftright(hash, 32) & 65535) * {band_rows}, 16) AS row",
        f"hash | {-(1 << 31)}L AS value",
    )
    min_hashes = [
        expr(f"min(if(row = {row}, value, 0L)) & {_LOW_HALF}L")
        for row in range(band_rows)
    ]
    bin_pairs = zip_longest(min_hashes[::2], min_hashes[1::2], fillvalue=lit(0))
    packed = [
        low.bitwiseOR(shiftleft(high, 32)).alias(f"rows{i}")
        for i, (low, high) in enumerate(bin_pairs)
    ]
    packed_names = [f"rows{i}" for i in range(len(packed))]
    node_bands = binned_hashes.groupBy("run", "cell").agg(*packed)
    node_bands = node_bands.selectExpr(
        "run", f"cell div {bands} AS node", f"cell % {bands} AS band", *packed_names
    )

    def collect_bands(col_name: str) -> Column:
        bins = (
            expr(f"bit_or(if(band = {band}, {col_name}, 0L))") for band in range(bands)
        )
        return array(*bins).alias(col_name)

    return node_bands.groupBy("run", "node").agg(*map(collect_bands, packed_names))


def densification_offsets(row: int, bands: int) -> list[int]:
    """Return the band offsets to probe when densifying a row's bins, starting with offset 0."""
    return [
        0,
        *random.Random(row).sample(range(1, bands), min(_LENDERS - 1, bands // 3)),
    ]


def _densified_bin(row: int, bands: int) -> Column:
    """Return the first non-empty bin in probe order, left-shifted by its priority.

    Non-empty bins have their high bit set, so the shift makes the earliest one the greatest.
    """
    candidates = [lit(0)]
    for rank, offset in enumerate(densification_offsets(row, bands)):
        packed = expr(f"rows{row // 2}[(band + {offset}) % {bands}]")
        value = (
            shiftrightunsigned(packed, 32) if row % 2 else packed.bitwiseAND(_LOW_HALF)
        )
        candidates.append(shiftleft(value, _LENDERS - rank))
    return greatest(*candidates)
