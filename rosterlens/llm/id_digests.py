"""Compute one SHA-256 digest per group of ids, for groups of any size."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterlens.llm.batches import split_by_rows

IDS_PER_PIECE = 4096


def id_digests(rows: DataFrame, group: str, id_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each binary ``group``'s ascending, comma-separated ids.

    The ids are range-partitioned and serialised in chunks, so a large group spans many tasks.
    Only the hashing is sequential; it streams over the serialised chunks one at a time.
    """

    def serialise_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_rows(batches, IDS_PER_PIECE):
            groups, ids = batch.columns
            is_boundary = pc.not_equal(groups[1:], groups[:-1]).to_numpy(
                zero_copy_only=False
            )
            offsets = np.flatnonzero(
                np.concatenate([[True], is_boundary, [True]])
            ).astype(np.int32)
            ids_csv = pc.binary_join(
                pa.ListArray.from_arrays(offsets, ids.cast(pa.string())), ","
            )
            yield batch.take(offsets[:-1]).append_column(
                "listed", ids_csv.cast(pa.binary())
            )

    def hash_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        digests = (
            (key, _sha256(key_chunks))
            for key, key_chunks in groupby(chunks, itemgetter(0))
        )
        for digest_batch in batched(digests, IDS_PER_PIECE):
            yield pa.record_batch(
                list(map(pa.array, zip(*digest_batch))), [group, "sha256"]
            )

    sorted_ids = rows.select(group, id_col).orderBy(group, id_col)
    chunks = sorted_ids.mapInArrow(
        serialise_ids, f"{sorted_ids.schema.toDDL()}, listed binary"
    )
    sorted_chunks = chunks.repartition(group).sortWithinPartitions(group, id_col)
    return sorted_chunks.mapInArrow(hash_groups, f"{group} binary, sha256 string")


def _sha256(chunks: Iterable[tuple]) -> str:
    digest, separator = hashlib.sha256(), b""
    for *_, ids_csv in chunks:
        digest.update(separator + ids_csv)
        separator = b","
    return digest.hexdigest()
