"""Find the MinHash buckets with multiple members, given that nearly all buckets are singletons.

One row per node and band would cost more to shuffle than the texts themselves. Instead, keys are
shuffled as packed blocks, each key range is sorted as a whole, and only colliding keys become rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, xxhash64

from rosterlens.llm.batches import split_by_bytes
from rosterlens.llm.linking import shared_buckets
from rosterlens.llm.tables import materialise
from rosterlens.llm.text_arrays import mix64
from rosterlens.session import get_shuffle_partitions

KEYS_PER_PARTITION = 250_000

# This many members from one batch prove that a bucket is larger than a pair. Further members need
# not be co-located with them, so they are partitioned by node hash to avoid skew from hot buckets.
_WITNESSES = 3


def bucket_members(
    texts_df: DataFrame, key_fn: Callable[[list[bytes]], np.ndarray], bands: int
) -> DataFrame:
    """Return the ``shared_buckets`` output for a materialised table of ``node`` and binary ``text``.

    ``key_fn`` returns a row of ``bands`` keys for each input text. Buckets that contain exactly the
    same two nodes are deduplicated into one, and only its non-pivot member is listed.
    """
    num_tasks = get_shuffle_partitions(texts_df.sparkSession)
    num_partitions = num_tasks * max(
        1, math.ceil(texts_df.count() * bands / (num_tasks * KEYS_PER_PARTITION))
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.concatenate(
                [key_fn(chunk["text"].to_pylist()) for chunk in split_by_bytes([batch])]
            )
            yield _pack_band_keys(
                keys.ravel(), batch["node"].to_numpy().repeat(bands), num_partitions
            )

    packed_df = texts_df.select("node", "text").mapInArrow(
        pack_batches,
        "part bigint, is_surplus boolean, keys binary, first_node bigint, offsets binary",
    )
    grouped = packed_df.groupBy("part")
    members_df = materialise(
        grouped.applyInArrow(_shared, "bucket long, node long, pivot long"), "members"
    )
    pairs_df = materialise(
        members_df.select("node", "pivot").dropna().distinct(), "pairs"
    )
    large_buckets_df = members_df.filter("pivot IS NULL").select(
        "node", array("bucket").alias("buckets")
    )
    return shared_buckets(large_buckets_df).unionByName(
        pairs_df.withColumn("bucket", xxhash64("*"))
    )


def _pack_band_keys(
    keys: np.ndarray, nodes: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    order, first_node = np.argsort(keys), nodes.min()
    keys, nodes = keys[order], nodes[order]
    offsets = (nodes - first_node).astype(np.min_scalar_type(np.ptp(nodes)))
    is_surplus = np.zeros(len(keys), bool)
    is_surplus[_WITNESSES:] = keys[_WITNESSES:] == keys[:-_WITNESSES]
    partition_keys = keys.copy()
    partition_keys[is_surplus] = mix64(nodes[is_surplus])
    block_ids = ((partition_keys >> 32) * num_partitions >> 32).view(
        np.int64
    ) + num_partitions * is_surplus
    order = np.argsort(block_ids, kind="stable")
    blocks = np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1)
    return pa.RecordBatch.from_pylist(
        [
            {
                "part": block_ids[indices[0]] % num_partitions,
                "is_surplus": is_surplus[indices[0]],
                "keys": keys[indices].tobytes(),
                "first_node": first_node,
                "offsets": offsets[indices].tobytes(),
            }
            for indices in blocks
        ]
    )


def _shared(parcels: pa.Table) -> pa.Table:
    """Return a partition's members of buckets of three or more, and its pairs as (node, pivot)."""
    keys, nodes, is_surplus = map(
        np.concatenate, zip(*map(_unpack_band_keys, parcels.to_pylist()))
    )
    colocated = np.flatnonzero(~is_surplus)
    colocated = colocated[np.argsort(keys[colocated])]
    starts = np.flatnonzero(np.diff(keys[colocated], prepend=~keys[colocated[:1]]))
    sizes = np.diff(starts, append=len(colocated))
    members = np.append(
        colocated[np.repeat(sizes > 2, sizes)], np.flatnonzero(is_surplus)
    )
    pivots, paired_nodes = np.sort(
        nodes[colocated[starts[sizes == 2, None] + [0, 1]]]
    ).T
    columns = {
        "bucket": [keys[members].view(np.int64), pa.nulls(len(pivots), pa.int64())],
        "node": [nodes[members], paired_nodes],
        "pivot": [pa.nulls(len(members), pa.int64()), pivots],
    }
    return pa.table(
        {name: pa.chunked_array(chunks) for name, chunks in columns.items()}
    )


def _unpack_band_keys(parcel: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.frombuffer(parcel["keys"], np.uint64)
    offsets = np.frombuffer(
        parcel["offsets"], f"u{len(parcel['offsets']) // len(keys)}"
    )
    nodes = parcel["first_node"] + offsets.astype(np.int64)
    return keys, nodes, np.full(len(keys), parcel["is_surplus"])
