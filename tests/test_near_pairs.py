"""Tests comparing single-precision candidate pair pruning with double-precision brute force."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from rosterlens.functions.matrices import from_sparse_bytes, to_bytes, to_sparse_bytes
from rosterlens.operators import neighbours
from rosterlens.operators.near_pairs import find_candidate_pairs
from rosterlens.session import create_literal_df

NUM_NEIGHBOURS = 6


def assert_contains_nearest_neighbours(pairs, vectors, query_ids, candidate_ids):
    distances = np.linalg.norm(
        vectors[query_ids, None] - vectors[candidate_ids], axis=2
    )
    rows, columns = np.nonzero(distances <= np.sort(distances)[:, [NUM_NEIGHBOURS - 1]])
    assert set(zip(query_ids[rows], candidate_ids[columns])) <= set(zip(*pairs))


@pytest.mark.parametrize("scale, shift", [(1, 0), (1e-3, 1e6), (1e60, 0)])
def test_pruning_drops_most_pairs_and_keeps_nearest_neighbours(scale, shift):
    vectors = np.random.default_rng(1).normal(shift, scale, size=(1701, 8))
    vectors[-1] += 1e4 * scale
    sides = np.arange(601), np.arange(601, 1701)
    [pairs] = find_candidate_pairs(vectors, sides, NUM_NEIGHBOURS, both_ways=False)
    assert_contains_nearest_neighbours(pairs, vectors, *sides)
    assert len(pairs[0]) < 1.3 * NUM_NEIGHBOURS * 601


def test_tile_comparison_has_bounded_peak_memory():
    vectors = np.random.default_rng(2).normal(size=(30_000, 76))
    mock_tiles_df = mock.MagicMock()
    ids = np.arange(len(vectors))
    tile = pa.table({"id": ids, "resides": ids < 1000, "vector": to_bytes(vectors)})
    neighbours._compared(mock_tiles_df, NUM_NEIGHBOURS - 1, both_ways=True)
    compare = mock_tiles_df.groupBy().applyInArrow.call_args.args[0]
    tracemalloc.start()
    compare(tile)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * vectors.nbytes


def test_single_precision_ties_are_kept_in_both_directions():
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 2, (1500, 12)) + rng.normal(scale=1e-10, size=(1500, 12))
    sides = np.arange(1100), np.arange(1100, 1500)
    forward, reverse = find_candidate_pairs(
        vectors, sides, NUM_NEIGHBOURS, both_ways=True
    )
    assert_contains_nearest_neighbours(forward, vectors, *sides)
    assert_contains_nearest_neighbours(reverse, vectors, *sides[::-1])


def test_pairs_are_not_materialized_for_many_equidistant_points():
    sides = np.arange(1000), np.arange(1000, 2000)
    assert (
        find_candidate_pairs(np.ones((2000, 4)), sides, NUM_NEIGHBOURS, both_ways=True)
        is None
    )


@pytest.mark.parametrize("width", [1, 31, 32, 33, 76])
def test_sparse_bytes_round_trip_is_bit_exact(width):
    values = [0, 0, 1, -0.0, -1, 0.1, 5e-324, np.inf, np.nan]
    vectors = np.random.default_rng(width).choice(values, (50, width))
    packed = to_sparse_bytes(vectors)
    for packed_slice in (packed[7:], pa.chunked_array([packed[7:20], packed[20:]])):
        assert from_sparse_bytes(packed_slice, width).tobytes() == vectors[7:].tobytes()


def test_cell_assignment_compresses_mostly_binary_vectors_to_a_third(spark):
    rng = np.random.default_rng(4)
    vectors = np.hstack([rng.normal(size=(40, 21)), rng.integers(0, 2, (40, 55))])
    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id bigint, features array<double>"
    )
    assigned = neighbours._assign_cells(
        points_df, "id", vectors[:3], probes=2
    ).collect()
    assert sum(len(point.vector) for point in assigned) < vectors.nbytes / 3


def test_distant_pairs_are_pruned_in_groups_across_blocks(monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(14_300, 3))
    mask_sizes = []
    nonzero = np.flatnonzero
    sides = np.arange(10_000), np.arange(10_000, len(vectors))
    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: mask_sizes.append(mask.size) or nonzero(mask)
    )
    forward, reverse = find_candidate_pairs(
        vectors, sides, NUM_NEIGHBOURS, both_ways=True
    )
    assert sum(mask_sizes) < 0.7 * len(sides[0]) * len(sides[1])
    assert_contains_nearest_neighbours(forward, vectors, sides[0][::37], sides[1])
    assert_contains_nearest_neighbours(reverse, vectors, sides[1][::17], sides[0])
