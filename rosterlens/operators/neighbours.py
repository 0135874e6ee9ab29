"""Approximate nearest neighbours using an inverted file (IVF) index, and exact search for queries.

The space is partitioned into cells around centroids fitted on a bounded sample. Each point is
indexed in its nearest cell and probes its ``PROBES`` nearest cells. Two points are compared if
either probes the other's cell, so a vector is shuffled a fixed number of times at any table size.

Points have a unique bigint key and an array of ``features``.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    avg,
    col,
    collect_list,
    dense_rank,
    explode,
    first,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    xxhash64,
)

from rosterlens.functions.draws import ticket, uniform
from rosterlens.functions.literals import constant
from rosterlens.functions.matrices import (
    from_bytes,
    from_lists,
    from_sparse_bytes,
    to_bytes,
    to_lists,
    to_sparse_bytes,
)
from rosterlens.operators.lookup import join_lookup
from rosterlens.operators.near_pairs import Pairs, find_candidate_pairs
from rosterlens.operators.ranking import top_per_group
from rosterlens.session import checkpoint

PROBES = 8

# Approximate limit on the indexed points, and on the queries, that one task compares. Larger cells
# are compared block by block, so cells are sized to hold ``BLOCK_ROWS / PROBES`` points or fewer.
BLOCK_ROWS = 65_536

# Sample size per centroid, and the overall cap, for fitting the centroids on the driver.
SAMPLE_PER_CELL = 128
LARGEST_SAMPLE = 262_144

_FEWEST_SAMPLED_PER_CELL = 16
_FITTING_ROUNDS = 8
_DISTANCES_AT_ONCE = 1 << 18
_VECTORS_AT_ONCE = 256
_UNPACKED_AT_ONCE = 1024
_LINKS = "id bigint, neighbour_id bigint, distance double"


def nearest_neighbours(
    points: DataFrame,
    key: str,
    size: int,
    count: int,
    seed: int,
    block_rows: int = BLOCK_ROWS,
    probes: int = PROBES,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each point.

    Returns the key, ``rank``, ``neighbour_id`` and exact ``distance``. ``points`` has ``size`` rows
    and is read twice. Every point gets its full number of neighbours, with exact duplicates first.
    The result depends on the seed but not on the input partitioning. More ``probes`` find more of
    the true neighbours; use ``recall`` to measure this.
    """
    if size < 2:
        return exact_neighbours(points, points, key, count)
    num_cells = math.ceil(max(math.sqrt(size) / 4, size * probes / block_rows))
    centroids = _fit_centroids(points, key, size, num_cells, count + 1, seed)
    assigned = checkpoint(_assign_cells(points, key, centroids, probes))
    width = centroids.shape[1]
    point_counts, query_counts, max_copies = _count_cell_sizes(
        assigned, len(centroids), count + 1
    )

    def search(df: DataFrame) -> DataFrame:
        indexed = df.select("id", "vector", col("cells")[0].alias("cell"))
        queries = df.select("id", "vector", explode("cells").alias("cell"))
        tiles = _assign_tiles(
            indexed,
            queries,
            _blocks(point_counts, block_rows),
            _blocks(query_counts, block_rows),
        )
        return _rank_neighbours(
            _compared(tiles, count, both_ways=True, sparse_width=width), count
        )

    if max_copies <= count + 1:
        return search(assigned).withColumnRenamed("id", key)
    # Ties are broken by lowest key, so only the first few duplicates of a vector can be neighbours.
    retained = checkpoint(
        top_per_group(assigned, ["vector"], col("id"), count + 1, "id")
    )
    return (
        search(retained)
        .union(_excess_duplicate_neighbours(assigned, retained, count))
        .withColumnRenamed("id", key)
    )


def exact_neighbours(
    queries: DataFrame,
    points: DataFrame,
    key: str,
    count: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the exact ``count`` nearest ``points`` for each query, excluding self-matches.

    Each pair of a query block and a point block is compared in its own task, so memory is bounded
    but the cost is the product of the two input sizes.
    """
    serialise = arrow_udf(lambda features: to_bytes(from_lists(features)), "binary")
    columns = (
        col(key).alias("id"),
        serialise("features").alias("vector"),
        lit(0).alias("cell"),
    )
    sides = points.select(*columns), queries.select(*columns)
    tiles = _assign_tiles(
        *sides, *(_blocks([side.count()], block_rows) for side in sides)
    )
    return _rank_neighbours(
        _compared(tiles, count, both_ways=False), count
    ).withColumnRenamed("id", key)


def recall(
    neighbours: DataFrame,
    points: DataFrame,
    key: str,
    count: int,
    sample_every: int = 20,
) -> DataFrame:
    """Evaluate ``neighbours`` against an exact search, for keys divisible by ``sample_every``.

    ``recall`` is the fraction of a point's neighbours that are within the distance of its farthest
    true neighbour. ``distance`` and ``true_distance`` sum over the given and the true neighbours.
    """
    is_sampled = col(key) % sample_every == 0
    ground_truth = exact_neighbours(
        points.filter(is_sampled), points, key, count
    ).groupBy(key)
    true_stats = ground_truth.agg(
        F.max("distance").alias("reach"), F.sum("distance").alias("true_distance")
    )
    sampled = neighbours.filter(is_sampled).join(true_stats, key).groupBy(key)
    return sampled.agg(
        avg((col("distance") <= col("reach")).cast("int")).alias("recall"),
        F.sum("distance").alias("distance"),
        first("true_distance").alias("true_distance"),
    )


def _fit_centroids(
    points: DataFrame,
    key: str,
    size: int,
    num_cells: int,
    min_cluster_size: int,
    seed: int,
) -> np.ndarray:
    """Fit k-means on a sample, dropping clusters below ``min_cluster_size`` distinct points."""
    sample_size = min(num_cells * SAMPLE_PER_CELL, LARGEST_SAMPLE)
    sample_df = points.filter(
        uniform(col(key), seed, "centres") < 2 * sample_size / size
    )
    sample_df = sample_df.orderBy(ticket(col(key), seed, "centres")).limit(sample_size)
    sample = from_lists(sample_df.toArrow()["features"].combine_chunks())
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    centroids = sample[
        : min(num_cells, math.ceil(len(sample) / _FEWEST_SAMPLED_PER_CELL))
    ]
    for _ in range(_FITTING_ROUNDS):
        labels = _nearest_indices(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    cluster_sizes = np.bincount(
        _nearest_indices(sample, centroids, 1)[:, 0], minlength=len(centroids)
    )
    return centroids[cluster_sizes >= min(min_cluster_size, cluster_sizes.max())]


def _assign_cells(
    points: DataFrame, key: str, centroids: np.ndarray, probes: int
) -> DataFrame:
    """Return each point's ``id``, sparse-encoded ``vector`` and probed ``cells``, nearest first."""

    @arrow_udf("struct<vector: binary, cells: array<bigint>>")
    def encode_and_assign(features: pa.Array) -> pa.Array:
        vectors = from_lists(features) + 0.0
        fields = to_sparse_bytes(vectors), to_lists(
            _nearest_indices(vectors, centroids, probes)
        )
        return pa.StructArray.from_arrays(fields, ["vector", "cells"])

    return points.select(
        col(key).alias("id"), encode_and_assign("features").alias("at")
    ).select("id", "at.*")


def _count_cell_sizes(
    assigned: DataFrame, num_cells: int, copy_limit: int
) -> tuple[list[int], list[int], int]:
    """Return the point and query counts per cell, and the most copies of any one vector.

    The per-cell counts include at most ``copy_limit`` copies of each vector.
    """
    vector_counts = assigned.groupBy(xxhash64("vector"), "cells").count()
    probed_cells = vector_counts.select(
        "count", posexplode("cells").alias("turn", "cell")
    )
    capped_count = least("count", lit(copy_limit))
    aggregates = (
        F.sum(capped_count * (col("turn") == 0).cast("int")),
        F.sum(capped_count),
        F.max("count"),
    )
    cell_stats = np.zeros((num_cells, len(aggregates)), np.int64)
    for cell, *stats in probed_cells.groupBy("cell").agg(*aggregates).collect():
        cell_stats[cell] = stats
    point_counts, query_counts, max_copies = cell_stats.T.tolist()
    return point_counts, query_counts, max(max_copies)


def _excess_duplicate_neighbours(
    assigned: DataFrame, retained: DataFrame, count: int
) -> DataFrame:
    """Return the neighbours of duplicates excluded from ``retained``, which need no search."""
    vector_hash = sha2("vector", 256).alias("crowd")
    duplicate_groups = retained.groupBy(vector_hash).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    duplicate_groups = checkpoint(duplicate_groups.filter(F.size("ids") > count))
    joined = join_lookup(
        assigned.select("id", vector_hash), duplicate_groups, "crowd", "id"
    )
    neighbours = joined.filter(col("id") > array_max("ids")).select(
        "id", posexplode("ids")
    )
    return neighbours.filter(col("pos") < count).select(
        "id", col("pos") + 1, "col", lit(0.0)
    )


def _blocks(cell_sizes: list[int], block_rows: int) -> Column:
    block_counts = [
        max(1, math.ceil(cell_size / block_rows)) for cell_size in cell_sizes
    ]
    return constant(block_counts, "array<bigint>")[col("cell")]


def _assign_tiles(
    points: DataFrame, queries: DataFrame, x_blocks: Column, y_blocks: Column
) -> DataFrame:
    """Split each cell into a tile grid, replicating points down columns and queries across rows."""

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("id"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    tiled_points = points.withColumns(
        {
            "resides": lit(True),
            "x": hash_to_block(x_blocks),
            "y": explode_blocks(y_blocks),
        }
    )
    tiled_queries = queries.withColumns(
        {
            "resides": lit(False),
            "x": explode_blocks(x_blocks),
            "y": hash_to_block(y_blocks),
        }
    )
    return tiled_points.unionByName(tiled_queries)


def _compared(
    tiles: DataFrame, count: int, both_ways: bool, sparse_width: int | None = None
) -> DataFrame:
    """Find each query's nearest indexed points per tile, and also the reverse if ``both_ways``.

    Vectors are dense doubles, or sparse-encoded with ``sparse_width`` dimensions if that is given.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        is_indexed = tile["resides"].to_numpy()
        vectors = _as_matrix(tile["vector"], sparse_width)
        id_order = np.argsort(ids, kind="stable")
        sides = id_order[~is_indexed[id_order]], id_order[is_indexed[id_order]]
        if (
            pairs := find_candidate_pairs(vectors, sides, count + 1, both_ways)
        ) is None:
            directions = (sides, sides[::-1])[: 1 + both_ways]
            pairs = [
                _nearest_pairs(vectors, *direction, count + 1)
                for direction in directions
            ]
        source_idx, neighbour_idx = map(np.concatenate, zip(*pairs, strict=True))
        edges = {"id": ids[source_idx], "neighbour_id": ids[neighbour_idx]}
        edges["distance"] = _distances(vectors, source_idx, neighbour_idx)
        return pa.table(edges).filter(ids[source_idx] != ids[neighbour_idx])

    return tiles.groupBy("cell", "x", "y").applyInArrow(search_tile, _LINKS)


def _as_matrix(encoded: pa.ChunkedArray, sparse_width: int | None) -> np.ndarray:
    """Decode vectors in batches, so that only one dense copy of the tile is held in memory."""
    width = sparse_width or len(encoded[0].as_py()) // 8
    decode = from_sparse_bytes if sparse_width else partial(from_bytes, kind=np.float64)
    matrix = np.empty((len(encoded), width))
    for start in range(0, len(encoded), _UNPACKED_AT_ONCE):
        batch = slice(start, start + _UNPACKED_AT_ONCE)
        matrix[batch] = decode(encoded[batch], width=width)
    return matrix


def _nearest_pairs(
    vectors: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray, count: int
) -> Pairs:
    neighbour_idx = candidate_idx[
        _nearest_indices(vectors[query_idx], vectors[candidate_idx], count)
    ]
    return query_idx.repeat(neighbour_idx.shape[1]), neighbour_idx.ravel()


def _distances(
    vectors: np.ndarray, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(source))
    for start in range(0, len(source), _VECTORS_AT_ONCE):
        batch = slice(start, start + _VECTORS_AT_ONCE)
        distances[batch] = np.linalg.norm(
            vectors[source[batch]] - vectors[other[batch]], axis=1
        )
    return distances


def _rank_neighbours(edges: DataFrame, count: int) -> DataFrame:
    """Keep each point's ``count`` nearest distinct neighbours; duplicates share a dense rank."""
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    ranked = edges.withColumn("rank", dense_rank().over(distance_window))
    return ranked.filter(col("rank") <= count).distinct()[
        "id", "rank", "neighbour_id", "distance"
    ]


def _nearest_indices(queries: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to ``count`` nearest points for each query, nearest first."""
    indices = np.zeros((len(queries), min(count, len(points))), np.int64)
    if not indices.size:
        return indices
    queries = queries - points[0]
    points = points - points[0]
    half_sq_norms = np.square(points).sum(axis=1) / 2
    batch_size = max(64, _DISTANCES_AT_ONCE // len(points))
    for start in range(0, len(queries), batch_size):
        # The score is half the query's squared norm minus half the squared distance.
        scores = queries[start : start + batch_size] @ points.T - half_sq_norms
        for column in indices[start : start + batch_size].T:
            column[:] = scores.argmax(axis=1)
            scores[np.arange(len(column)), column] = -np.inf
    return indices
