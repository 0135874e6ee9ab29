"""Seeded, exact-size stratified sampling (splits, folds and balanced bags) and class weights.

Each employee is assigned a hash of the seed and their id. A sample of ``n`` from a class consists
of its ``n`` lowest hashes, so only the cutoff has to be found, which takes a few counting passes.
Membership is then a simple comparison: no rows are sorted or shuffled, and the result is
independent of row order and partitioning.

All functions expect rows with a unique ``employee_id`` and a 0/1 ``label``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, when

from rosterlens.functions.draws import DEFAULT_SEED, ticket
from rosterlens.operators.selection import HASHES, Distributions

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5
DEFAULT_BAGS = 5


class ClassSizes(NamedTuple):
    """Employee counts per class, indexed by label."""

    stayers: int
    leavers: int

    def balanced_weights(self) -> tuple[float, ...]:
        """Return the (stayer, leaver) weights that give each class half of the total weight."""
        return tuple(sum(self) / (2 * max(size, 1)) for size in self)

    def leaver_boost(self) -> float:
        """Return the positive class weight: the stayer-to-leaver ratio, with a minimum of 1."""
        return max(1.0, self.stayers / max(1, self.leavers))


def class_sizes(rows: DataFrame) -> ClassSizes:
    """Count the stayers and leavers."""
    counts = [count_if(col("label") == label) for label in (0, 1)]
    return ClassSizes(*rows.agg(*counts).first())


def training_class_sizes_by_fold(rows: DataFrame, folds: int) -> list[ClassSizes]:
    """For each held-out ``fold``, count the stayers and leavers in the other folds."""
    fold_counts = rows.groupBy("fold", "label").count().collect()

    def count_training_rows(held_out_fold: int, target_label: int) -> int:
        return sum(
            count
            for fold, label, count in fold_counts
            if fold != held_out_fold and label == target_label
        )

    return [
        ClassSizes(count_training_rows(fold, 0), count_training_rows(fold, 1))
        for fold in range(folds)
    ]


def with_split(
    rows: DataFrame, test_share: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a train/test ``split`` column using ``stratified_split_column``."""
    return rows.withColumn("split", stratified_split_column(rows, test_share, seed))


def stratified_split_column(
    rows: DataFrame, test_share: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Mark ``test_share`` of each class, to the nearest row, as test and the rest as train."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    sampler = _RandomSampler(rows, ["split"], seed)
    [is_test] = sampler.samples(
        [ClassSizes(*(round(n * test_share) for n in sampler.sizes))]
    )
    return when(is_test, "test").otherwise("train")


def with_folds(
    rows: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    sampler = _RandomSampler(rows, ["fold"], seed)
    boundaries = [
        ClassSizes(*(n * fold // folds for n in sampler.sizes))
        for fold in range(1, folds)
    ]
    return rows.withColumn(
        "fold",
        sum((~in_sample).cast("int") for in_sample in sampler.samples(boundaries)),
    )


def with_bags(
    rows: DataFrame, bags: int = DEFAULT_BAGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``in_bag``, an array of membership flags for ``bags`` independent balanced samples.

    Each bag has the whole minority class and as many majority rows, sampled without replacement.
    """
    sampler = _RandomSampler(rows, [f"bag {index}" for index in range(bags)], seed)
    minority_size = min(sampler.sizes)
    return rows.withColumn(
        "in_bag", array(*sampler.samples([ClassSizes(minority_size, minority_size)]))
    )


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add ``balanced_weight`` and ``boost_weight``, computed from the class counts of ``rows``."""
    sizes = class_sizes(rows)
    stayer_weight, leaver_weight = sizes.balanced_weights()
    is_leaver = col("label") == 1
    return rows.withColumns(
        {
            "balanced_weight": when(is_leaver, leaver_weight).otherwise(stayer_weight),
            "boost_weight": when(is_leaver, sizes.leaver_boost()).otherwise(1.0),
        }
    )


class _RandomSampler:
    """Stratified sampler with an independent hash per salt and shared counting passes."""

    def __init__(self, rows: DataFrame, salts: Sequence[str], seed: int):
        self._draws = [ticket(col("employee_id"), seed, salt) for salt in salts]
        self._classes = [col("label") == label for label in (0, 1)]
        class_hashes = [
            when(in_class, row_hash)
            for row_hash in self._draws
            for in_class in self._classes
        ]
        self._tickets = Distributions(rows, class_hashes, HASHES)
        self.sizes = ClassSizes(*self._tickets.counts[:2])

    def samples(self, sizes: Sequence[ClassSizes]) -> list[Column]:
        """Return a sample membership predicate for each salt and each entry in ``sizes``."""
        quotas = [
            [
                (2 * hash_index + label, size)
                for label, size in enumerate(sample_sizes)
                if size
            ]
            for hash_index in range(len(self._draws))
            for sample_sizes in sizes
        ]
        cutoffs = self._tickets.values_at(chain.from_iterable(quotas))

        def is_within_quota(quota: tuple[int, int]) -> Column:
            hash_index, label = divmod(quota[0], 2)
            return self._classes[label] & (self._draws[hash_index] <= cutoffs[quota])

        return [
            reduce(or_, map(is_within_quota, sample_quotas), lit(False))
            for sample_quotas in quotas
        ]
