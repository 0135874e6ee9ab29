"""Run NumPy code over a DataFrame's text column in small chunks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Working arrays are tens of times larger than a chunk, so this also keeps them near CPU cache size.
CHUNK_BYTES = 512 * 1024

# Pickle this package's code by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def split_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches between rows into non-empty chunks of about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, length in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, length)


def split_by_rows[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_rows: int
) -> Iterator[Rows]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    output_ddl: str,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace ``inputs``, which must include a non-null binary ``text``, with computed columns.

    ``compute`` receives a chunk's input columns as lists. It returns one list, NumPy array or Arrow
    array for each column declared in ``output_ddl``.
    """
    passthrough_fields = [field for field in df.schema if field.name not in inputs]
    output_fields = StructType.fromDDL(output_ddl).fields
    names = [field.name for field in passthrough_fields + output_fields]
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches):
            results = compute(*(chunk[name].to_pylist() for name in inputs))
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                chunk.drop_columns(list(inputs)).columns + columns, names
            )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_fields)
    )


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
