import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from rosterlens.llm.queries import vector_codes
from rosterlens.llm.sliced_codebook import SlicedCodebook
from rosterlens.llm.vector_codes import (
    decode_vector,
    encode,
    fit_codebooks,
    load_codebooks,
    save_codebooks,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    sort_rows,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = pa.struct(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)


def pairwise_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def brute_force(rows):
    """Yield the expected query rows by comparing every subvector with every centroid."""
    non_null_rows = [
        row for row in rows if row[1] and all(x is not None for x in row[1])
    ]
    valid_rows = [row for row in non_null_rows if all(map(math.isfinite, row[1]))]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    quantized = np.array(
        [
            [math.floor(4096 * float(np.float32(x))) for x in row[1]]
            for row in valid_rows
        ]
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(quantized, 8, axis=1):
        centroids = subvectors[:16].copy()
        for _ in range(6):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for cluster, count in Counter(nearest).items():
                centroids[cluster] = subvectors[nearest == cluster].sum(axis=0) // count
        squared_distances = pairwise_squared_distances(subvectors, centroids)
        codebooks += centroids.ravel().tolist()
        codes.append(squared_distances.argmin(axis=1).tolist())
        errors += squared_distances.min(axis=1)
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors.tolist(), strict=True):
        error_by_label[row[2]] += error
    for row, code, error in zip(valid_rows, zip(*codes), errors.tolist(), strict=True):
        yield row[0], bytes(code).hex(), error, error_by_label[row[2]], digest


def run_query(spark, rows, data_dir):
    vectors = pa.Table.from_struct_array(pa.array(rows, VECTORS_SCHEMA))
    pq.write_table(vectors, data_dir / "embeddings.parquet")
    return vector_codes(spark, str(data_dir))


@pytest.mark.parametrize(
    "entries, width, spread", [(1, 3, 9), (16, 8, 900), (200, 2, 4), (70, 1, 1)]
)
def test_sliced_codebook_finds_nearest_centroid_and_breaks_ties_by_index(
    entries, width, spread
):
    rng = np.random.default_rng(entries)
    codebook = rng.integers(-spread, spread + 1, (entries, width))
    points = rng.integers(-spread, spread + 1, (2000, width)) * rng.choice(
        [1, 1, 50], (2000, 1)
    )
    nearest, squared_distances = SlicedCodebook(codebook).nearest(points)
    assert (
        nearest.tolist()
        == pairwise_squared_distances(points, codebook).argmin(axis=1).tolist()
    )
    assert (
        squared_distances.tolist()
        == pairwise_squared_distances(points, codebook).min(axis=1).tolist()
    )


def test_in_cubes_selects_only_centroids_within_radius_on_every_axis():
    codebook = SlicedCodebook(np.array([[0, 0], [3, 3], [3, 4], [-3, 1], [9, 0]]))
    assert codebook.in_cubes(
        np.array([[0, 0], [50, 0]]), np.array([3, 3])
    ).tolist() == [[11], [0]]


def test_codes_match_brute_force_on_sample_table(spark, small_dir):
    rows = pq.read_table(Path(small_dir, "embeddings.parquet")).to_pylist()
    expected = brute_force([tuple(row.values()) for row in rows])
    assert sort_rows(vector_codes(spark, small_dir).collect()) == sort_rows(expected)


@pytest.mark.parametrize("ordinary", [0, 200])
def test_codes_match_brute_force_on_edge_cases(spark, tmp_path, ordinary):
    rng = np.random.default_rng(1)
    rows = [
        (i, (rng.integers(-2, 3, 16) / 8192).tolist(), i % 3) for i in range(ordinary)
    ]
    duplicate = [0.25] * 16
    rows += [
        (-5, duplicate, None),
        (-5, duplicate, None),
        (None, [-1e-9] * 16, None),
        (-6, duplicate, 1),
    ]
    rows += [
        (-8, [*duplicate[1:], invalid], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(-9, None, 1)]
    assert sort_rows(run_query(spark, rows, tmp_path).collect()) == sort_rows(
        brute_force(rows)
    )


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    assert run_query(spark, [], tmp_path).isEmpty()
    assert run_query(spark, [(1, None, None)], tmp_path).isEmpty()


def test_small_input_round_trips_and_preserves_columns(spark):
    rows = [(i, [i / 7, -i / 3, 0.5, i / 100, -2.0]) for i in range(40)]
    vectors_df = with_conflicting_columns(
        table(spark, [*rows, (77, [1.0]), (78, [])], VECTORS_SCHEMA)
    )
    codebooks = fit_codebooks(vectors_df, parts=2, entries=256, rounds=1)
    encoded_df = encode(vectors_df.withColumn("code", lit("earlier")), codebooks)
    assert encoded_df.columns == [
        *VECTORS_SCHEMA.names,
        *CONFLICTING_COLUMNS,
        "code",
        "error",
    ]
    decoded = encoded_df.select(
        "embedding", decode_vector(col("code"), codebooks), "error"
    ).collect()
    assert len(decoded) == len(rows)
    for original, approximation, error in decoded:
        assert error == 0 and approximation == pytest.approx(original, abs=0.5 / 4096)


@pytest.mark.parametrize("count", [0, 30])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, count):
    vectors_df = table(
        spark, [(i, [i / 7, -i / 3, i % 4]) for i in range(count)], VECTORS_SCHEMA
    )
    fitted = fit_codebooks(vectors_df, 2, 5, rounds=1, scale=100)
    path = f"{tmp_path}/codebooks.json"
    save_codebooks(spark, fitted, path)
    loaded = load_codebooks(spark, path)
    assert np.array_equal(loaded.entries, fitted.entries)
    assert encode(vectors_df, loaded).collect() == encode(vectors_df, fitted).collect()
    with pytest.raises(FileExistsError):
        save_codebooks(spark, loaded, path)


def test_extreme_components_are_clipped_to_avoid_overflow(spark):
    vectors_df = table(spark, [(1, [3e38] * 8), (2, [-3e38] * 8)], VECTORS_SCHEMA)
    rows = sorted(
        encode(vectors_df, fit_codebooks(vectors_df, entries=1, rounds=0)).collect()
    )
    assert rows[0]["error"] == 0 and 2**62 < rows[1]["error"] < 2**63
