"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlens.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_REPARTITION_BYTES_PER_CORE_RANGE = (128 * 1024, 16 * 1024 * 1024)
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_step_locks: dict[str, Lock] = {}

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(
    app_name: str = "rosterlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlens-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/rosterlens/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, then delete upstream shuffle files without waiting for GC."""
    checkpointed = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def lock_if_large(step: str, is_large: bool) -> AbstractContextManager:
    """Return the lock for ``step`` if it is large, otherwise a no-op context manager.

    Running a large step in one thread at a time limits peak disk usage, and a single run already
    saturates all cores.
    """
    return _step_locks.setdefault(step, Lock()) if is_large else nullcontext()


@contextmanager
def temporary_copy(
    rows: DataFrame, purpose: str, **options: str | int
) -> Iterator[DataFrame]:
    """Yield a Parquet copy of ``rows`` in the shared directory and delete the copy on exit."""
    spark = rows.sparkSession
    path = files.allocate_dir(spark, *new_work_dir(spark, purpose).rsplit("/", 1))
    try:
        rows.write.options(**options).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        files.remove_owned_dir(spark, path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on file sizes, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a medium-sized input across all cores before expensive per-row processing.

    Such an input is often a single Parquet row group, which only one task can read. Tiny inputs
    are not worth repartitioning and large ones are already partitioned, so neither is shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_bytes, max_bytes = _REPARTITION_BYTES_PER_CORE_RANGE
    return (
        rows.repartition(num_cores)
        if min_bytes <= estimate_size_bytes(rows) // num_cores <= max_bytes
        else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently in the caller's job group, preserving order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent zero-argument callables with ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)


class ThreadSafeCache:
    """Thread-safe cache in which each value is computed once, by the first thread to request it."""

    def __init__(self) -> None:
        self._values: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, Lock] = {}

    def once(self, key: Hashable, factory: Callable[[], Result]) -> Result:
        """Return the cached value for ``key``, calling ``factory`` on a cache miss."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._values:
                self._values[key] = factory()
            return self._values[key]
