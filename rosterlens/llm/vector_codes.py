"""Vector compression to one byte per subvector using product quantisation (Jegou et al., 2011).

All arithmetic uses integers, so codebooks and codes do not depend on how the data is partitioned.
Input rows have a ``vec_id`` and a numeric array ``embedding``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    expr,
    flatten,
    lit,
    size,
    struct,
    substr,
    transform,
)

from rosterlens.functions.literals import constant
from rosterlens.llm.batches import split_by_rows
from rosterlens.llm.sliced_codebook import SlicedCodebook
from rosterlens.sources import files

MAX_ENTRIES = 256

_BATCH_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors of dimension ``width``, scaled by ``scale``.

    ``entries`` holds the centroids, indexed by (subspace, centroid, component). If ``width`` is not
    divisible by the number of subspaces, the trailing subvectors are zero-padded.
    """

    entries: np.ndarray
    width: int
    scale: int

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into scaled integer subvectors, indexed by (subspace, vector, component).

        Components are clipped so that squared distances fit in 64 bits. For 64 dimensions and a
        scale of 4096, the limit is about +/-46,000.
        """
        parts, _, sub_dim = self.entries.shape
        limit = math.isqrt(np.iinfo(np.int64).max // max(self.width, 1)) // 2
        values = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), self.width)
        )
        scaled = np.floor(values.clip(-limit, limit) * self.scale).clip(-limit, limit)
        padded = np.pad(
            scaled.astype(np.int64), [(0, 0), (0, parts * sub_dim - self.width)]
        )
        return padded.reshape(len(vectors), parts, sub_dim).transpose(1, 0, 2)


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a new JSON file so later jobs can decode codes or encode more vectors.

    Codes are only valid for the codebooks that produced them, so an existing file raises
    ``FileExistsError`` and is not overwritten.
    """
    if files.exists(spark, path):
        raise FileExistsError(path)
    layout = {
        "width": codebooks.width,
        "scale": codebooks.scale,
        "shape": codebooks.entries.shape,
    }
    files.write_json(
        spark, path, layout | {"entries": codebooks.entries.ravel().tolist()}
    )


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by ``save_codebooks``."""
    saved = files.read_json(spark, path)
    centroids = np.array(saved["entries"], np.int64).reshape(saved["shape"])
    return Codebooks(centroids, saved["width"], saved["scale"])


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit a k-means codebook for each of ``parts`` contiguous subspaces, without sampling.

    Each component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the
    ``entries`` vectors with the smallest ids. Each iteration assigns every subvector to its nearest
    centroid (ties go to the lowest index) and updates each centroid to the floor of its cluster
    mean. Centroids of empty clusters are unchanged. An iteration scans the data once and shuffles
    only per-task partial sums.

    Vectors are skipped if they are null, contain null, NaN or infinity, or differ from the most
    common length (ties go to the longest). Null ids sort last, duplicate ids are ordered by vector,
    duplicate rows count separately, and other columns are ignored. With fewer than ``entries``
    vectors there is one centroid per vector, so empty input gives empty codebooks.
    """
    if parts < 1 or scale < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"codes need a part, a positive scale and 1 to {MAX_ENTRIES} entries"
        )
    valid_df = vectors.select("vec_id", "embedding").filter(_is_valid_vector())
    width_counts = valid_df.groupBy(size("embedding").alias("width")).count()
    width = width_counts.agg(F.max(struct("count", "width"))["width"]).first()[0] or 0
    training_df = valid_df.filter(size("embedding") == width)
    seeds = (
        training_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    empty = Codebooks(
        np.zeros((parts, 0, max(1, -(-width // parts))), np.int64), width, scale
    )
    codebooks = replace(empty, entries=empty.cut(seeds["embedding"].combine_chunks()))
    for _ in range(rounds if seeds.num_rows else 0):
        codebooks = _update_centroids(codebooks, training_df.select("embedding"))
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace each vector's ``code`` and squared quantisation ``error``, without a shuffle.

    The code has one byte per subvector: the index of its nearest centroid (ties go to the lowest
    index). The error is in the codebooks' scaled integer units. Rows that ``fit_codebooks`` would
    skip are dropped. All other rows keep their columns, including rows with null or duplicate ids.
    """

    @arrow_udf("struct<code: binary, error: bigint>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = None
        for batch in batches:
            indexes = indexes or list(map(SlicedCodebook, codebooks.entries))
            chunks = (
                codebooks.cut(chunk) for chunk in split_by_rows([batch], _BATCH_ROWS)
            )
            yield pa.concat_arrays([_encode_parts(indexes, chunk) for chunk in chunks])

    valid_df = vectors.filter(
        _is_valid_vector() & (size("embedding") == codebooks.width)
    )
    encoded = encode_batches("embedding")
    return valid_df.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each quantisation interval."""
    centroids = constant(codebooks.entries.tolist(), "array<array<array<bigint>>>")

    def get_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            conv(F.hex(substr(code, subspace + 1, lit(1))), 16, 10).cast("int")
        ]

    scaled = F.slice(flatten(transform(centroids, get_centroid)), 1, codebooks.width)
    return transform(scaled, lambda value: (value + 0.5) / codebooks.scale)


def _is_valid_vector() -> Column:
    """Return a predicate for non-null embeddings without null, NaN or infinite components.

    Relies on NaN sorting above infinity, and on ``array_contains`` returning null when it finds no
    match in an array that contains a null.
    """
    return expr(
        "size(embedding) = 0 OR "
        "array_max(embedding) < double('inf') AND NOT array_contains(embedding, float('-inf'))"
    )


def _encode_parts(indexes: list[SlicedCodebook], parts: np.ndarray) -> pa.Array:
    centroid_ids, sq_dists = zip(
        *map(SlicedCodebook.nearest, indexes, parts), strict=True
    )
    packed = pa.py_buffer(np.column_stack(centroid_ids).astype(np.uint8))
    codes = pa.Array.from_buffers(pa.binary(len(parts)), parts.shape[1], [None, packed])
    return pa.StructArray.from_arrays(
        [codes.cast(pa.binary()), sum(sq_dists)], ["code", "error"]
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each cluster's totals are its component sums, then its count."""
    parts, n_centroids, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = list(map(SlicedCodebook, codebooks.entries))
        totals = np.zeros((parts, n_centroids, sub_dim + 1), np.int64)
        for chunk in split_by_rows(batches, _BATCH_ROWS):
            for index, subvectors, acc in zip(
                indexes, codebooks.cut(chunk["embedding"]), totals
            ):
                with_count = np.pad(subvectors, [(0, 0), (0, 1)], constant_values=1)
                np.add.at(acc, index.nearest(subvectors)[0], with_count)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    by_cell = vectors.mapInArrow(
        compute_partial_sums, "cell bigint, total bigint"
    ).groupBy("cell")
    totals = np.zeros((parts, n_centroids, sub_dim + 1), object)
    for cell, total in by_cell.agg(
        F.sum(col("total").cast("decimal(28, 0)"))
    ).collect():
        totals.flat[cell] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return replace(codebooks, entries=np.where(counts > 0, means, codebooks.entries))
