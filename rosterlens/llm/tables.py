"""Intermediate tables that survive executor loss, and salted joins for skewed keys."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rosterlens.session import new_work_dir, get_shuffle_partitions
from rosterlens.sources import files

MEMBERS = "members"
SALT = "_salt"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTS_PER_TASK = 4
_MIN_PART_ROWS = 64

_intermediate_paths: ContextVar[list[str]] = ContextVar("stored_on_the_way")
_open_blocks: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_open_blocks_lock = Lock()


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in the session's shared directory and read them back.

    This truncates the lineage, so shuffle files are released immediately and downstream steps read
    only the columns they need.
    """
    with _table_writer(rows, purpose) as (writer, path):
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_bucketed(
    rows: DataFrame, column: str, num_buckets: int, purpose: str
) -> DataFrame:
    """Like ``materialise``, but bucketed so grouping by keys including ``column`` needs no shuffle.

    Bucketing requires a named table. Its catalog entry is dropped before returning.
    """
    spark = rows.sparkSession
    name = f"rosterlens_{uuid.uuid4().hex}"
    with _table_writer(rows, purpose) as (writer, path):
        writer.bucketBy(num_buckets, column).saveAsTable(
            name, format="parquet", path=path
        )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def _table_writer(
    rows: DataFrame, purpose: str
) -> Iterator[tuple[DataFrameWriter, str]]:
    spark = rows.sparkSession
    path = files.allocate_dir(spark, *new_work_dir(spark, purpose).rsplit("/", 1))
    _intermediate_paths.get([]).append(path)
    # By default, Spark keeps shuffle files until garbage collection.
    with default_setting(spark, _SHUFFLE_CLEANUP, "true"):
        # Most columns are hashes or text, which do not benefit from dictionary encoding.
        yield rows.write.option("parquet.enable.dictionary", False), path


def materialise_with_cleanup(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialise the result of ``build``, then delete the intermediate tables it created."""
    temp_paths: list[str] = []
    token = _intermediate_paths.set(temp_paths)
    try:
        rows = build()
    finally:
        _intermediate_paths.reset(token)
    result = materialise(rows, purpose)
    for path in temp_paths:
        files.remove_owned_dir(rows.sparkSession, path)
    return result


def member_count() -> Column:
    """Return the per-group row count aggregate that ``join_groups`` expects."""
    return count("*").alias(MEMBERS)


def part_count(spark: SparkSession) -> int:
    """Return the number of logical splits for a join: a few per shuffle partition."""
    return _PARTS_PER_TASK * get_shuffle_partitions(spark)


def part_size(spark: SparkSession, rows: int) -> float:
    """Return the per-key row count above which a key is salted, given ``rows`` total rows."""
    return max(rows / part_count(spark), _MIN_PART_ROWS)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    unsorted: bool = False,
) -> DataFrame:
    """Join rows to their groups, salting skewed keys to spread them across tasks.

    ``unsorted`` avoids a sort by using a shuffle hash join, which suits a narrow ``groups`` table.
    """
    salted, replicated = add_salt(rows, groups, join_keys, salt_cols)
    joined = salted.join(
        replicated.hint("shuffle_hash") if unsorted else replicated, [*join_keys, SALT]
    )
    return joined.drop(SALT)


def add_salt(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with a ``SALT`` column, and ``groups`` replicated for each possible salt.

    ``groups`` is a materialised table with one row per join key and its ``MEMBERS`` count. Groups
    larger than a quarter of the average partition are salted by hashing ``salt_cols``. Only these
    skewed keys are broadcast, and there are fewer than four per shuffle partition.
    """
    total_rows = groups.agg(F.sum(MEMBERS)).first()[0] or 0
    num_salts = ceil(col(MEMBERS) / part_size(rows.sparkSession, total_rows))
    skewed_keys = groups.filter(num_salts > 1).select(
        *join_keys, num_salts.alias("_parts")
    )
    salt = coalesce(pmod(xxhash64(*salt_cols), col("_parts")), lit(0))
    salted = rows.join(broadcast(skewed_keys), list(join_keys), "left").withColumn(
        SALT, salt
    )
    replicated = groups.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.drop("_parts"), replicated


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config option, unless the user has already set it.

    Queries may share a session, so the option is reference-counted and unset on the last exit.
    """
    with _open_blocks_lock:
        ref_counts = _open_blocks.setdefault(spark, Counter())
        is_managed = ref_counts[name] > 0 or spark.conf.get(name, None) is None
        if is_managed:
            ref_counts[name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _open_blocks_lock:
            if is_managed:
                ref_counts[name] -= 1
                if not ref_counts[name]:
                    spark.conf.unset(name)
