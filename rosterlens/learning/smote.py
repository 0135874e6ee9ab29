"""Synthetic minority oversampling (SMOTE; Chawla et al. 2002).

``vectors`` has an ``employee_id``, a 0/1 ``label`` and an array of ``features``. Oversample only
training data, never evaluation data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
)

from rosterlens.functions.draws import DEFAULT_SEED, random_integer, uniform
from rosterlens.learning.sampling import ClassSizes, class_sizes
from rosterlens.operators.lookup import join_hint
from rosterlens.operators.neighbours import nearest_neighbours, recall
from rosterlens.operators.ordered import with_row_numbers
from rosterlens.session import (
    checkpoint,
    checkpoint_and_clean_shuffles,
    create_literal_df,
    run_concurrently,
)

NEIGHBOURS = 5

_MAX_SAMPLES_PER_TASK = 1_000_000
_SYNTHETIC_SCHEMA = (
    "synthetic_no bigint, label int, source_id bigint, neighbour_id bigint, gap double, "
    "features array<double>"
)


def find_nearest_leavers(
    vectors: DataFrame, k: int = NEIGHBOURS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find each leaver's ``k`` approximate nearest neighbours among the other leavers."""
    leavers = _select_class_vectors(vectors, label=1)
    return nearest_neighbours(leavers, "employee_id", leavers.count(), k, seed)


def evaluate_neighbour_recall(
    vectors: DataFrame, k: int = NEIGHBOURS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the ``recall`` of ``find_nearest_leavers`` against an exact search of all leavers."""
    leavers = _select_class_vectors(vectors, label=1)
    neighbours = nearest_neighbours(leavers, "employee_id", leavers.count(), k, seed)
    return recall(neighbours, leavers, "employee_id", k)


def generate_synthetic_rows(
    vectors: DataFrame, seed: int = DEFAULT_SEED, sizes: ClassSizes | None = None
) -> DataFrame:
    """Generate enough minority rows to balance the classes, or none if fewer than two exist.

    Each row is interpolated a random fraction ``gap`` of the way from a random minority row to one
    of its nearest neighbours. A small minority class is broadcast, since a shuffle join would skew
    the new rows into a few tasks. A large one is joined once per neighbour pair, and the new rows
    are exploded only after the shuffles. The pairs are checkpointed without their vectors, so
    re-reading the result repeats neither the neighbour search nor the sampling.
    """
    spark = vectors.sparkSession
    sizes = sizes or class_sizes(vectors)
    minority_size = min(sizes)
    num_synthetic = max(sizes) - min(sizes)
    if minority_size < 2 or num_synthetic == 0:
        return create_literal_df(spark, [], _SYNTHETIC_SCHEMA)

    label = sizes.index(minority_size)
    minority_df, key = _select_class_vectors(vectors, label), "employee_id"
    numbered_df, neighbours, width = run_concurrently(
        spark,
        lambda: with_row_numbers(minority_df.select(key), [key], "member"),
        lambda: nearest_neighbours(minority_df, key, minority_size, NEIGHBOURS, seed),
        lambda: minority_df.select(size("features")).first()[0],
    )
    sample_id = col("id")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_synthetic // _MAX_SAMPLES_PER_TASK + 1,
    )
    samples = spark.range(1, num_synthetic + 1, numPartitions=num_partitions).select(
        sample_id.alias("synthetic_no"),
        (random_integer(minority_size, sample_id, seed, "source") + 1).alias("member"),
        (
            random_integer(
                min(NEIGHBOURS, minority_size - 1), sample_id, seed, "neighbour"
            )
            + 1
        ).alias("rank"),
        uniform(sample_id, seed, "gap").alias("gap"),
    )
    hint = join_hint(
        rows=minority_size * (1 + NEIGHBOURS), doubles=minority_size * width
    )
    neighbours = neighbours.join(numbered_df.hint(hint), key).drop("distance")
    minority_df, neighbours = minority_df.hint(hint), neighbours.withColumnRenamed(
        key, "source_id"
    )
    sample_struct = struct("synthetic_no", "gap")
    if hint == "broadcast":
        pairs = samples.select("member", "rank", array(sample_struct).alias("draws"))
    else:
        pairs = samples.groupBy("member", "rank").agg(
            collect_list(sample_struct).alias("draws")
        )
    return (
        checkpoint_and_clean_shuffles(
            pairs.join(neighbours.hint(hint), ["member", "rank"]).drop("member", "rank")
        )
        .join(minority_df.toDF("source_id", "start"), "source_id")
        .join(minority_df.toDF("neighbour_id", "end"), "neighbour_id")
        .select("source_id", "start", "neighbour_id", "end", inline("draws"))
        .withColumns({"label": lit(label), "features": _interpolate_features(width)})
        .select("synthetic_no", "label", "source_id", "neighbour_id", "gap", "features")
    )


def oversample(
    vectors: DataFrame, seed: int = DEFAULT_SEED, sizes: ClassSizes | None = None
) -> DataFrame:
    """Balance the classes by appending synthetic rows with a ``synthetic_no`` and a null id."""
    synthetic_df = generate_synthetic_rows(vectors, seed, sizes).select(
        "synthetic_no", "label", "features"
    )
    return vectors.unionByName(synthetic_df, allowMissingColumns=True)


def _interpolate_features(width: int) -> Column:
    """Interpolate linearly between the ``start`` and ``end`` vectors.

    The expression is unrolled by index because Spark would interpret a lambda for every element.
    """
    values = ", ".join(
        f"start[{i}] + gap * (`end`[{i}] - start[{i}])" for i in range(width)
    )
    # The no-op lambda makes Spark split the generated code into methods the JVM can optimise.
    return concat(expr(f"array({values})"), transform(array(), lambda value: value))


def _select_class_vectors(vectors: DataFrame, label: int) -> DataFrame:
    return checkpoint(
        vectors.filter(col("label") == label).select("employee_id", "features")
    )
