"""Publish results as immutable, versioned directories.

Each write goes to a new ``v000001``, ``v000002`` ... directory and becomes visible only once its
commit file exists. The commit file lists every part in that version, so opening a store takes one
read regardless of history length. Readers see the previous version until the new one is committed,
and an interrupted job never exposes partial data. A store supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, xxhash64
from pyspark.sql.types import StructType

from rosterlens.operators.ranking import last_per_key
from rosterlens.sources import files

# A part is compacted with all later parts once their combined size reaches this multiple of its
# own. This keeps both the rewrites per row and the number of parts per table logarithmic.
MERGE_FACTOR = 6

_COMMIT_FILE = "_commit.json"


class NoCommittedVersionError(FileNotFoundError):
    """A committed version was expected, but none was found."""


class Part(NamedTuple):
    """The data from a single write: its version number and size in bytes."""

    number: int
    size: int


@dataclass(frozen=True)
class Version:
    """A committed write: its own ``data`` directory and all ``parts`` active as of that commit.

    ``label`` identifies the run or micro-batch that wrote it.
    """

    data: str
    parts: Sequence[Part]
    label: str | None
    schema: dict | None


class Store:
    """A versioned output location for data in any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._last_known: int | None = None

    @contextmanager
    def publish(
        self,
        *,
        label: str | None = None,
        keeping: Sequence[Part] = (),
        schema: dict | None = None,
    ) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an error."""
        number = self.next_number()
        data_dir = files.allocate_dir(self.spark, self._folder(number), "data")
        yield data_dir
        parts = [*keeping, Part(number, files.get_total_bytes(self.spark, data_dir))]
        commit = {"parts": parts, "label": label, "schema": schema}
        files.write_json_atomically(
            self.spark, f"{self._folder(number)}/{_COMMIT_FILE}", commit
        )

    def parts(self) -> list[Part]:
        """Return the active parts, oldest first, or an empty list if nothing is committed."""
        version = self._newest()
        return list(version.parts) if version else []

    def current(self) -> Version:
        """Return the latest committed version."""
        version = self._newest()
        if version is None:
            raise NoCommittedVersionError(f"nothing has been stored at {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest() is not None

    def was_written_by(self, label: str) -> bool:
        """Return whether the latest committed version has the given ``label``."""
        version = self._newest()
        return version is not None and version.label == label

    def superseded(self) -> list[str]:
        """List the data directories of replaced or aborted writes, which new readers never open."""
        active = [part.number for part in self.parts()]
        unused = [
            n
            for n in self._listed_numbers()
            if n < max(active, default=0) and n not in active
        ]
        return [
            data_dir
            for data_dir in map(self._data, unused)
            if files.exists(self.spark, data_dir)
        ]

    def remove_superseded(self) -> list[str]:
        """Delete this run's superseded directories and return those left by previous runs."""
        for data_dir in filter(files.is_own, self.superseded()):
            files.remove_owned_dir(self.spark, data_dir)
        return self.superseded()

    def next_number(self) -> int:
        """Return the next version number. Only the first call lists the store's directories."""
        if self._last_known is None:
            self._last_known = max(self._listed_numbers(), default=0)
        number = self._last_known + 1
        while files.exists(self.spark, self._folder(number)):
            self._last_known, number = number, number + 1
        return number

    def _newest(self) -> Version | None:
        for number in range(self.next_number() - 1, 0, -1):
            commit_file = f"{self._folder(number)}/{_COMMIT_FILE}"
            if files.exists(self.spark, commit_file):
                commit = files.read_json(self.spark, commit_file)
                parts = [Part(*part) for part in commit["parts"]]
                return Version(
                    self._data(number), parts, commit["label"], commit["schema"]
                )
        return None

    def _listed_numbers(self) -> list[int]:
        names = files.matching_names(self.spark, self.path, "v*")
        return sorted(
            int(name[1:]) for name in names if re.fullmatch("v[0-9]{6,}", name)
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _data(self, number: int) -> str:
        return f"{self._folder(number)}/data"


class Table(Store):
    """A versioned Parquet table."""

    partitioned_by: Sequence[str] = ()

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, label, keeping=())

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, label, keeping=self.parts())

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self.read_parts()

    def read_parts(self, first: int = 0) -> DataFrame:
        """Read the rows as written, without merging, starting at part index ``first``."""
        return self._rows_of(self.current(), first)

    def _rows_of(self, version: Version, first: int = 0) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(
            *(self._data(part.number) for part in version.parts[first:])
        )

    def _write(
        self, rows: DataFrame, label: str | None, keeping: Sequence[Part]
    ) -> None:
        with self.publish(
            label=label, keeping=keeping, schema=rows.schema.jsonValue()
        ) as path:
            rows.write.partitionBy(*self.partitioned_by).parquet(path)


class CompactingTable(Table):
    """A table that handles frequent small appends with size-tiered compaction.

    If ``ordered_by`` is set, files are sorted by that column so that range filters on it benefit
    from data skipping.
    """

    def __init__(self, spark: SparkSession, path: str, ordered_by: str | None = None):
        super().__init__(spark, path)
        self.ordered_by = ordered_by

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` atomically, then compact parts if needed."""
        self.append(
            rows.sortWithinPartitions(self.ordered_by) if self.ordered_by else rows,
            label,
        )
        parts = self.parts()
        for i, oldest_part in enumerate(parts[:-1]):
            if sum(part.size for part in parts[i:]) >= MERGE_FACTOR * oldest_part.size:
                merged = self.folded(self.read_parts(i))
                compacted = (
                    merged.orderBy(self.ordered_by) if self.ordered_by else merged
                )
                self._write(compacted, label, keeping=parts[:i])
                return

    def read(self) -> DataFrame:
        """Read the current version with all parts merged."""
        version = self.current()
        rows = self._rows_of(version)
        return self.folded(rows) if len(version.parts) > 1 else rows

    def folded(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple parts. The default implementation returns them unchanged."""
        return rows


class CountsTable(CompactingTable):
    """Counts per key. Each append has at most one row per key and increments the stored counts."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = tuple(key)

    def folded(self, rows: DataFrame) -> DataFrame:
        """Sum the counts for each key."""
        sum_exprs = [
            F.sum(name).alias(name) for name in rows.columns if name not in self.key
        ]
        return rows.groupBy(*self.key).agg(*sum_exprs)


class KeyedTable(CompactingTable):
    """A table with one row per key.

    An upsert writes only its own rows and leaves the files for other keys untouched. Each row
    stores the ``write_no`` of its upsert, and reads keep the latest row for each key.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = tuple(key)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically insert or replace whole rows by key."""
        self.add(rows.withColumn("write_no", lit(self.next_number())), label)

    def latest(self) -> DataFrame:
        """Return the most recently written row, breaking ties by the highest key."""
        return self.read_parts().orderBy(*map(desc, ("write_no", *self.key))).limit(1)

    def folded(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the most recently written row."""
        return last_per_key(rows, self.key, ["write_no"]).select(rows.columns)


class PeriodTable(KeyedTable):
    """A table with one report document per period, where each write is partitioned by period.

    Filters on the period benefit from partition pruning, and writes remain atomic across all
    their periods, which overwriting partitions in place could not guarantee.
    """

    def __init__(self, spark: SparkSession, path: str, period: str):
        super().__init__(spark, path, [period])
        self.partitioned_by = self.key

    def _rows_of(self, version: Version, first: int = 0) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        data_dirs = (self._data(part.number) for part in version.parts[first:])
        part_dfs = (
            self.spark.read.schema(schema).parquet(data_dir) for data_dir in data_dirs
        )
        return reduce(DataFrame.unionByName, part_dfs).select(schema.names)

    def _write(
        self, rows: DataFrame, label: str | None, keeping: Sequence[Part]
    ) -> None:
        num_partitions = self.spark.sparkContext.defaultParallelism
        super()._write(
            rows.repartition(num_partitions, xxhash64(*self.key)), label, keeping
        )
