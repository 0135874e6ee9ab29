from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    posexplode,
    sin,
    spark_partition_id,
    sqrt,
)

from rosterlens.learning.sampling import with_bags, with_folds, with_split
from rosterlens.learning.smote import generate_synthetic_rows
from rosterlens.plans import sampling
from rosterlens.session import create_literal_df

VECTORS_SCHEMA = "employee_id bigint, label int, features array<double>"


def labelled(spark, num_negatives, num_positives):
    label = (col("id") >= num_negatives).cast("int").alias("label")
    return spark.range(num_negatives + num_positives).select(
        col("id").alias("employee_id"), label
    )


def tally(df, *columns):
    return Counter(
        {row[:-1]: row[-1] for row in df.groupBy(*columns).count().collect()}
    )


@pytest.mark.parametrize("sizes", [(300_003, 41_234), (7, 12), (3, 1), (5, 0), (0, 0)])
def test_samples_have_exact_sizes(spark, sizes):
    df = labelled(spark, *sizes)
    split_counts = tally(with_split(df, test_share=0.3), "label", "split")
    fold_counts = tally(with_folds(df, folds=4), "label", "fold")
    bagged_df = with_bags(df, bags=3).select("label", posexplode("in_bag"))
    bag_counts = tally(bagged_df, "label", "pos", "col")
    for label, size in enumerate(sizes):
        assert abs(split_counts[label, "test"] - 0.3 * size) < 1
        assert split_counts[label, "test"] + split_counts[label, "train"] == size
        fold_sizes = [fold_counts[label, fold] for fold in range(4)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1
        assert [bag_counts[label, bag, True] for bag in range(3)] == [min(sizes)] * 3


@pytest.mark.parametrize("sample", [with_split, with_folds, with_bags])
def test_samples_depend_on_seed_but_not_partitioning(spark, sample):
    df = labelled(spark, 900, 100)
    baseline = sorted(sample(df, seed=1).collect())
    repartitioned_df = df.repartition(7).sortWithinPartitions(desc("employee_id"))
    assert baseline == sorted(sample(repartitioned_df, seed=1).collect())
    assert baseline != sorted(sample(df, seed=2).collect())


def test_samples_are_uncorrelated_with_ids_and_each_other(spark):
    majority_df = with_bags(
        with_folds(with_split(labelled(spark, 20_000, 5000)))
    ).where("label = 0")
    assignments = [
        (
            row.employee_id,
            row.employee_id % 2,
            row.split == "test",
            row.fold,
            *row.in_bag,
        )
        for row in majority_df.collect()
    ]
    correlations = np.corrcoef(np.array(assignments, dtype=float), rowvar=False)
    assert np.abs(correlations - np.eye(len(correlations))).max() < 0.03


def test_sampling_queries_keep_every_employee(spark, awkward_dir):
    split_df = sampling.stratified_split(spark, awkward_dir)
    class_counts = tally(split_df, "label")
    assert split_df.count() == 400
    assert tally(sampling.stratified_folds(spark, awkward_dir), "label") == class_counts
    bags_df = sampling.balanced_bags(spark, awkward_dir)
    assert bags_df.count() == 5 * 400
    assert set(tally(bags_df.where("draws = 1"), "bag", "label").values()) == {
        min(class_counts.values())
    }


def test_oversampling_and_neighbours_against_brute_force(spark, medium_dir):
    balanced = sampling.balanced_training_set(spark, medium_dir).toPandas()
    assert balanced.label.mean() == 0.5
    minority = balanced[(balanced.label == 1) & balanced.employee_id.notna()]
    vectors = np.stack(minority.features)
    index_by_id = {emp_id: index for index, emp_id in enumerate(minority.employee_id)}
    knn_dists = np.array(
        [np.sort(np.linalg.norm(vectors - vec, axis=1))[1:6] for vec in vectors]
    )

    neighbours = sampling.minority_neighbours(spark, medium_dir).toPandas()
    left, right = (
        vectors[neighbours[name].map(index_by_id)]
        for name in ("employee_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        neighbours.distance, np.linalg.norm(left - right, axis=1)
    )
    assert (
        len(neighbours) == knn_dists.size
        and neighbours.distance.sum() <= 1.15 * knn_dists.sum()
    )

    metrics = sampling.neighbour_recall(spark, medium_dir).toPandas()
    assert sorted(metrics.employee_id) == sorted(
        emp_id for emp_id in index_by_id if emp_id % 20 == 0
    )
    np.testing.assert_allclose(
        metrics.true_distance, knn_dists[metrics.employee_id.map(index_by_id)].sum(1)
    )
    assert metrics.recall.mean() >= 0.9

    synthetic = sampling.smote_oversample(spark, medium_dir).toPandas()
    assert sorted(synthetic.synthetic_no) == list(
        range(1, len(balanced) // 2 - len(minority) + 1)
    )
    assert (synthetic.source_id != synthetic.neighbour_id).all()
    source_indices = synthetic.source_id.map(index_by_id)
    start = vectors[source_indices]
    end = vectors[synthetic.neighbour_id.map(index_by_id)]
    expected = start + synthetic.gap.to_numpy()[:, None] * (end - start)
    np.testing.assert_allclose(np.stack(synthetic.features), expected, atol=1e-12)
    assert (
        np.linalg.norm(end - start, axis=1).mean()
        <= 1.15 * knn_dists[source_indices].mean()
    )
    assert synthetic.gap.between(0, 1).all() and abs(synthetic.gap.mean() - 0.5) < 0.02
    source_counts = np.bincount(source_indices, minlength=len(minority))
    assert source_counts.var() == pytest.approx(source_counts.mean(), rel=0.15)


def test_smote_oversamples_minority_class_deterministically(spark):
    df = create_literal_df(
        spark, [(n, int(n > 1), [n, -1.0]) for n in range(12)], VECTORS_SCHEMA
    )
    rows = sorted(generate_synthetic_rows(df).collect())
    assert len(rows) == 8
    assert {(row.label, row.source_id + row.neighbour_id) for row in rows} == {(0, 1)}
    assert rows == sorted(generate_synthetic_rows(df.repartition(5)).collect())


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 1]])
def test_smote_returns_empty_when_balanced_or_too_few_minority_rows(spark, labels):
    df = create_literal_df(
        spark, [(n, label, [1.0]) for n, label in enumerate(labels)], VECTORS_SCHEMA
    )
    assert generate_synthetic_rows(df).isEmpty()


def test_smote_avoids_partition_skew_with_two_minority_rows(spark):
    df = labelled(spark, 20_000, 2).withColumn(
        "features", array(col("employee_id") / 2)
    )
    synthetic_df = generate_synthetic_rows(df)
    partitions = (
        synthetic_df.groupBy(spark_partition_id())
        .agg(count("features").alias("rows"))
        .collect()
    )
    assert sum(p.rows for p in partitions) == 19_998
    assert (
        max(p.rows for p in partitions)
        <= 19_998 / spark.sparkContext.defaultParallelism + 1
    )


def test_smote_output_is_identical_with_and_without_broadcast(spark, request):
    features = array(sin("employee_id"), sqrt("employee_id"))
    df = labelled(spark, 300, 40).withColumn("features", features)
    expected = sorted(generate_synthetic_rows(df).collect())
    request.getfixturevalue("nothing_fits_in_memory")
    assert len(expected) == 260 and expected == sorted(
        generate_synthetic_rows(df).collect()
    )
