import math
import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    length,
    lit,
    sin,
    spark_partition_id,
    when,
    xxhash64,
)

from rosterlens.operators import neighbours, selection
from rosterlens.operators.lookup import join_lookup, filter_by_ids, exclude_ids
from rosterlens.operators.neighbours import exact_neighbours, nearest_neighbours, recall
from rosterlens.operators.ordered import (
    with_row_numbers,
    with_group_positions,
    with_exclusive_running_sums,
)
from rosterlens.operators.ranking import top_per_group
from rosterlens.operators.selection import HASHES, Distributions
from rosterlens.session import create_literal_df
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "crowded").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    return spark.range(9000, numPartitions=5).select(
        row_id.alias("employee_id"), key.alias("key"), (row_id % 7).alias("score")
    )


@pytest.fixture
def lengths(skewed):
    keys_df = skewed.select("key").where(col("key") != "1").distinct()
    return keys_df.withColumn("length", length("key"))


def test_small_lookup_join_avoids_shuffle(skewed, lengths):
    joined_df = join_lookup(skewed, lengths, "key")
    assert_same_rows(joined_df, skewed.join(lengths, "key", "left"))
    assert joined_df.groupBy(spark_partition_id()).agg(F.sum("length")).count() == 5


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    skewed, lengths, nothing_fits_in_memory, configure
):
    configure("spark.sql.shuffle.partitions", "30")
    joined_df = join_lookup(skewed, lengths, "key")
    assert_same_rows(joined_df, skewed.join(lengths, "key", "left"))
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("length"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 3 * 9000 / 30


def test_id_filters_split_rows_when_ids_exceed_memory_limit(
    skewed, nothing_fits_in_memory
):
    ids_df = skewed.where("score = 0")
    assert_same_rows(filter_by_ids(skewed, ids_df.union(ids_df)), ids_df)
    assert_same_rows(exclude_ids(skewed, ids_df), skewed.where("score > 0"))


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_breaks_ties_by_id(skewed, limit):
    top_df = top_per_group(skewed, ["key"], desc("score"), limit).where(
        "key = 'crowded'"
    )
    expected = sorted(range(0, 9000, 3), key=lambda row_id: (-(row_id % 7), row_id))[
        :limit
    ]
    assert {row.rank: row.employee_id for row in top_df.collect()} == dict(
        enumerate(expected, 1)
    )


def test_row_numbers_are_contiguous_across_partitions(skewed):
    rows = with_row_numbers(skewed, [desc("score"), "employee_id"], "place").collect()
    expected = sorted(range(9000), key=lambda row_id: (-(row_id % 7), row_id))
    assert {row.place: row.employee_id for row in rows} == dict(enumerate(expected, 1))


def test_positions_reset_per_group_when_groups_span_partitions(skewed):
    df = skewed.where(col("key").isin("crowded", "1", "499"))
    ranked = with_group_positions(df, "key", [desc("score"), "employee_id"]).toPandas()
    for _, group in ranked.sort_values(
        ["score", "employee_id"], ascending=[0, 1]
    ).groupby("key"):
        assert list(group.place) == list(range(1, len(group) + 1))
        assert set(group.group_size) == {len(group)}


def test_running_sums_accumulate_across_partitions(skewed):
    rows = with_exclusive_running_sums(
        skewed, ["employee_id"], earlier="score"
    ).collect()
    expected = accumulate((row_id % 7 for row_id in range(8999)), initial=0)
    assert {row.employee_id: row.earlier for row in rows} == dict(enumerate(expected))


def test_running_sums_reset_per_group(spark):
    df = spark.range(900).withColumns({"group": col("id") >= 800, "one": lit(1)})
    rows = with_exclusive_running_sums(
        df, ["id"], within=["group"], earlier="one"
    ).collect()
    assert {row.id: row.earlier for row in rows} == {n: n % 800 for n in range(900)}


@pytest.mark.parametrize("parts", [16, selection.PARTS_PER_BUCKET])
def test_medians_and_moments_are_exact(spark, monkeypatch, parts):
    monkeypatch.setattr(selection, "PARTS_PER_BUCKET", parts)
    rng = random.Random(3)
    generators = {
        "smooth": lambda: rng.gauss(5000, 900),
        "narrow": lambda: 1e9 + rng.random(),
        "tied": lambda: rng.choice([0.25, 0.25, rng.random(), None]),
        "wide": lambda: rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-100, 100),
        "zeros": lambda: rng.choice([0.0, -0.0]),
        "constant": lambda: 0.1,
    }
    rows = [[generate() for generate in generators.values()] for _ in range(3000)]
    df = create_literal_df(
        spark, rows, ", ".join(f"{name} double" for name in generators)
    )
    null_col = lit(None).cast("double")
    distributions = Distributions(df, [*map(col, generators), null_col])

    non_null_values = [
        [value for value in column if value is not None] for column in zip(*rows)
    ]
    assert distributions.medians() == [*map(statistics.median, non_null_values), None]
    for index, values in enumerate(non_null_values):
        summary = distributions.summary(index)
        assert (summary.low, summary.high, summary.size) == (
            min(values),
            max(values),
            len(values),
        )
        assert summary.mean == pytest.approx(statistics.fmean(values), rel=1e-12, abs=0)
        assert summary.deviation == pytest.approx(
            statistics.pstdev(values), rel=1e-6, abs=0
        )


def test_rank_lookup_handles_extreme_double_and_bigint_values(spark):
    doubles = [-1.7e308, -1e300, -5e-324, 0.0, 5e-324, 1e-323, 1e300, 1.5e308, 1.7e308]
    bigints = [-(2**63), 1 - 2**63, 2 - 2**63, -1, 0, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    for values, data_type, buckets in [
        (doubles, "double", selection.ANY_MAGNITUDE),
        (bigints, "bigint", HASHES),
    ]:
        df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
        expected = {(0, rank): value for rank, value in enumerate(values, 1)}
        assert Distributions(df, [col("x")], buckets).values_at(expected) == expected


def find_neighbours(spark, vectors, partitions=3, **options):
    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id bigint, features array<double>"
    )
    neighbours_df = nearest_neighbours(
        points_df.repartition(partitions), "id", len(vectors), 5, 7, **options
    )
    return sorted(map(tuple, neighbours_df.collect()))


def test_approximate_neighbours_are_near_optimal_and_include_duplicates(spark):
    rng = np.random.default_rng(0)
    identical = np.ones((400, 12))
    repeated = rng.normal(size=(40, 12)).repeat(6, axis=0)
    vectors = np.vstack([identical, repeated, rng.normal(size=(600, 12))])
    actual = find_neighbours(spark, vectors, block_rows=64)

    assert [row[:2] for row in actual] == [
        (n, k) for n in range(len(vectors)) for k in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert len({(src, dst) for src, _, dst, _ in actual if src != dst}) == len(actual)
    for src, _, dst, distance in actual:
        assert distance == pytest.approx(math.dist(vectors[src], vectors[dst]))
        assert distance == 0 or src >= len(identical) + len(repeated)
    all_distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    assert sum(row[3] for row in actual) <= 1.15 * np.sort(all_distances)[:, 1:6].sum()
    assert actual == find_neighbours(spark, vectors, partitions=7, block_rows=64)


@pytest.mark.parametrize("size", [400, 1200])
def test_recall_is_at_least_90_percent_across_blocks(spark, size):
    vectors = np.random.default_rng(3).normal(size=(size, 12))
    exact_ids = np.argsort(np.linalg.norm(vectors[:, None] - vectors[None], axis=2))[
        :, 1:6
    ]
    actual = find_neighbours(spark, vectors, block_rows=64)
    assert (
        sum(dst in exact_ids[src] for src, _, dst, _ in actual) >= 0.9 * exact_ids.size
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_all_pairs_are_neighbours_with_fewer_than_k_points(spark, size):
    assert len(find_neighbours(spark, np.eye(size))) == size * (size - 1)


def test_probing_own_cell_does_not_produce_self_matches(spark):
    actual = find_neighbours(
        spark, np.random.default_rng(1).normal(size=(14, 3)), block_rows=6
    )
    assert (
        len({(src, dst) for src, _, dst, _ in actual if src != dst})
        == len(actual)
        == 14 * 5
    )


@pytest.mark.parametrize("dimensions, clusters", [(1, 1), (4, 3)])
def test_neighbours_on_a_line_and_in_tight_clusters(spark, dimensions, clusters):
    rng = np.random.default_rng(2)
    centres = rng.normal(scale=1000, size=(clusters, dimensions)).repeat(
        900 // clusters, 0
    )
    vectors = centres + rng.normal(size=centres.shape)
    exact_distances = np.sort(np.linalg.norm(vectors[:, None] - vectors[None], axis=2))[
        :, 1:6
    ]
    actual = find_neighbours(spark, vectors, block_rows=32)
    assert sum(row[3] for row in actual) <= 1.15 * exact_distances.sum()


def test_exact_search_matches_brute_force_across_blocks(spark):
    vectors = np.random.default_rng(5).normal(size=(500, 20))
    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id bigint, features array<double>"
    )
    actual = sorted(
        exact_neighbours(
            points_df.where("id % 4 = 0"), points_df, "id", 3, 60
        ).collect()
    )
    expected = np.argsort(np.linalg.norm(vectors[::4, None] - vectors, axis=2))[:, 1:4]
    assert [row.neighbour_id for row in actual] == expected.ravel().tolist()


@pytest.mark.parametrize("size", [2000, 8000, 32_000])
def test_recall_holds_at_scale_with_constant_replication_factor(
    spark, monkeypatch, size
):
    coordinates = (sin(xxhash64("id", lit(axis)) % 1000) for axis in range(16))
    points_df = spark.range(size).withColumn("features", array(*coordinates))
    shuffled_row_counts = []
    original_compare = neighbours._compared

    def compare_spy(tiles, *args, **kwargs):
        shuffled_row_counts.append(tiles.count())
        return original_compare(tiles, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_compared", compare_spy)
    metrics = recall(
        nearest_neighbours(points_df, "id", size, 5, 7), points_df, "id", 5
    ).toPandas()
    assert shuffled_row_counts[0] == size * (neighbours.PROBES + 1)
    assert len(metrics) == size / 20 and metrics.recall.mean() >= 0.9
    assert metrics.true_distance.sum() <= metrics.distance.sum() + 1e-6
