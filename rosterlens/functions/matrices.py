"""Conversions between Arrow vector columns and NumPy matrices, for use on executors."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle the package by value so executors can run its NumPy code without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def from_lists(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_bytes(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype, width: int
) -> np.ndarray:
    """Decode binary values into a matrix of dtype ``kind`` with ``width`` columns."""
    return _get_bytes_and_offsets(values)[0].view(kind).reshape(-1, width)


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Encode each row as a binary value, which Spark transfers much faster than a numeric array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def to_sparse_bytes(matrix: np.ndarray) -> pa.Array:
    """Encode rows like ``to_bytes``, but compactly for doubles that are often 0 or 1.

    Each row is a bitmap with two bits per element, followed by the values other than 0 and 1.
    """
    words = np.ascontiguousarray(matrix, float).view(np.uint64)
    is_one = matrix == 1
    is_other = (words != 0) & ~is_one
    bitmap = np.packbits(np.hstack([is_one, is_other]), axis=1)
    bitmap = np.ascontiguousarray(
        np.pad(bitmap, ((0, 0), (0, -bitmap.shape[1] % 8)))
    ).view(np.uint64)
    keep_mask = np.hstack([np.ones(bitmap.shape, bool), is_other])
    offsets = 8 * np.append(0, keep_mask.sum(axis=1).cumsum())
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.hstack([bitmap, words])[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def from_sparse_bytes(values: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Losslessly decode ``to_sparse_bytes`` output into rows of ``width`` doubles."""
    data, offsets = _get_bytes_and_offsets(values)
    words = data.view(np.uint64)
    bitmap_indices = offsets[:, None] // 8 + np.arange(math.ceil(2 * width / 64))
    bitmap = np.unpackbits(
        words[bitmap_indices].view(np.uint8), axis=1, count=2 * width
    )
    matrix = bitmap[:, :width].astype(float)
    matrix[bitmap[:, width:].view(bool)] = np.delete(
        words, bitmap_indices.ravel()
    ).view(float)
    return matrix


def _get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the binary values and the start offset of each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets[:-1] - offsets[0],
    )
