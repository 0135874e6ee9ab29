"""Random sampling for gradient boosting: bin edges, row subsamples and feature subsets.

The samples match MLlib's for the same seed, partitioning and row order, so a seed produces the
same model with either implementation.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    monotonically_increasing_id,
    rand,
    row_number,
)

from rosterlens.functions.matrices import from_lists
from rosterlens.learning.forest_growth import EDGE_SAMPLE
from rosterlens.learning.tree_nodes import BINS
from rosterlens.session import checkpoint


def sampled_edges(
    vectors: DataFrame,
    tasks: int,
    sizes: tuple[int, int],
    weights: tuple[float, float],
    seed: int,
) -> list[list[float]]:
    """Compute each feature's bin edges as weighted quantiles of a bounded sample of ``vectors``.

    Rows are sampled as if hash-partitioned by ``employee_id`` into ``tasks`` partitions and sorted
    within each by ``employee_id`` and ``features``.
    """
    fraction = min(EDGE_SAMPLE / sum(sizes), 1.0)
    sample = _sample_vectors(vectors, tasks, fraction, seed).toArrow().sort_by("place")
    row_weights = np.take(weights, sample["label"])
    total = fraction * math.sumprod(sizes, weights)
    columns = from_lists(sample["features"].combine_chunks()).T
    return [_quantile_edges(column, row_weights, total) for column in columns]


def row_subsample_mask(seed: int, trees: int, share: float) -> Column:
    """Return an array flagging the trees that sample the row; empty if there is no subsampling."""
    flags = [rand(seed + tree + 1) < share for tree in range(trees) if share < 1]
    return array(*flags).cast("array<boolean>")


class FeatureSampler:
    """Samples a fraction (``share``) of the ``width`` features for each successive tree node."""

    def __init__(self, seed: int, width: int, share: float):
        self._seeds = _java_random_longs(seed)
        self._width = width
        self._size = math.ceil(share * width)

    def take(self, num_nodes: int) -> np.ndarray:
        """Return a reservoir sample of feature indices for each of the next ``num_nodes`` nodes."""
        reservoirs = np.tile(np.arange(self._size), (num_nodes, 1))
        rng = _xorshift(list(islice(self._seeds, num_nodes)))
        for feature in range(self._size, self._width):
            uniform = (next(rng) % 2**26 * 2**27 + next(rng) % 2**27) / 2**53
            slots = (uniform * (feature + 1)).astype(int)
            nodes_to_update = np.flatnonzero(slots < self._size)
            reservoirs[nodes_to_update, slots[nodes_to_update]] = feature
        return reservoirs


def _sample_vectors(
    vectors: DataFrame, tasks: int, share: float, seed: int
) -> DataFrame:
    """Sample the row IDs, then join them back to their feature vectors.

    Sampling depends only on row position (``place``), so only the IDs need to be repartitioned.
    """
    spark, key = vectors.sparkSession, "employee_id"
    id_window, [sample_seed] = Window.partitionBy(key), next(_xorshift([seed])).astype(
        np.int32
    )
    ids_df = vectors.select(key).repartition(tasks, key)
    ids_df = ids_df.withColumn("turn", row_number().over(id_window.orderBy(key)))
    jdf = (
        ids_df.sortWithinPartitions(key)
        .withColumn("place", monotonically_increasing_id())
        ._jdf
    )
    sampled_ids = jdf.javaRDD().sample(False, share, int(sample_seed))
    sampled_ids = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_ids, jdf.schema()), spark
    )
    sampled_ids = broadcast(
        checkpoint(sampled_ids).toDF("drawn_id", "drawn_turn", "place")
    )

    id_matches = col(key).eqNullSafe(col("drawn_id"))
    matched_df = vectors.join(sampled_ids, id_matches, "left_semi")
    matched_df = matched_df.withColumn(
        "turn", row_number().over(id_window.orderBy("features"))
    )
    sample_df = matched_df.join(
        sampled_ids, id_matches & (col("turn") == col("drawn_turn"))
    )
    return sample_df.select("place", "label", "features")


def _quantile_edges(
    column: np.ndarray, row_weights: np.ndarray, total: float
) -> list[float]:
    """Compute weighted quantile bin edges for one feature.

    The weight of zero is the sample's expected ``total`` weight minus that of the nonzero values.
    """
    is_nonzero = np.abs(column) > 0
    column = column[is_nonzero]
    row_weights = row_weights[is_nonzero]
    if (zero_weight := total - row_weights.sum()) > 100 * len(column) * np.finfo(
        float
    ).eps:
        column = np.append(column, 0)
        row_weights = np.append(row_weights, zero_weight)
    values, inverse = np.unique(column, return_inverse=True)
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(midpoints) < BINS:
        return midpoints
    cumulative = np.bincount(inverse, row_weights).cumsum().tolist()
    edges = []
    target = total / BINS
    for midpoint, before, after in zip(
        midpoints, cumulative[:-1], cumulative[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += total / BINS
    return edges[: BINS - 1]


def _java_random_longs(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random.nextLong`` sequence for ``seed``, modulo 2**64."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        upper = (state * multiplier + 11) % 2**48
        state = (upper * multiplier + 11) % 2**48
        yield (upper >> 16 << 32) + (state >> 16) - (state >> 47 << 32)


def _xorshift(seeds: list[int]) -> Iterator[np.ndarray]:
    """Yield successive Marsaglia xorshift states, one per seed, initialized from its hash."""
    words = (
        np.array([seed % 2**64 for seed in seeds], ">u8").view("<u4").reshape(-1, 2).T
    )
    low_bits = _murmur3_hash(words, np.uint32(0x3C074A61))
    state = _murmur3_hash(words, low_bits).astype(np.uint64) << 32 | low_bits
    while True:
        state = state ^ state << 21
        state ^= state >> 35
        state ^= state << 4
        yield state


def _murmur3_hash(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Return the 32-bit MurmurHash3 of each column of ``words``."""
    for word in words * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= words.itemsize * len(words)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier
    return state
