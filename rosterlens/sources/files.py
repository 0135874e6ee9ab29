"""Directory and small-file utilities for any file system that Spark can read."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_made_in_this_run: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the entry names in ``folder`` that match a glob; empty if ``folder`` does not exist."""
    return [status.getPath().getName() for status in _matches(spark, folder, pattern)]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in ``folder`` matches a glob pattern."""
    return len(_matches(spark, folder, pattern)) > 0


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).drop("content")


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def allocate_dir(spark: SparkSession, parent: str, name: str) -> str:
    """Return an unused path in ``parent``, registered for this run to write to and later delete."""
    path = f"{parent}/{name}"
    if exists(spark, path):
        raise FileExistsError(path)
    _made_in_this_run.add(path)
    return path


def is_own(path: str) -> bool:
    """Return whether this run created the directory."""
    return path in _made_in_this_run


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory created by this run. This is the library's only delete operation."""
    if not is_own(path):
        raise PermissionError(f"{path} was not made by this run, so it is left alone")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"could not remove {path}")
    _made_in_this_run.discard(path)


def commit_path(spark: SparkSession, finished: str, path: str) -> None:
    """Rename a fully written file or directory to its final ``path``, which must not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, finished)[1], hadoop_path):
        raise OSError(f"could not put {path} in place")


def write_text(spark: SparkSession, path: str, text: str, update: bool = False) -> None:
    """Write a text file. If it already exists, overwrite it when ``update`` is set, or fail."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, update)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file, failing rather than overwriting an existing one."""
    write_text(spark, path, json.dumps(content, indent=2))


def write_json_atomically(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically, so readers never see a partial write."""
    write_json(spark, f"{path}.pending", content)
    commit_path(spark, f"{path}.pending", path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _matches(spark: SparkSession, folder: str, pattern: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern)
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
