"""The lower subtrees of a large forest, stored in a table and never collected to the driver.

A branch is the subtree below one ``node`` of a ``tree``. Branches are stored in tree order, in
small groups of one table row each, keyed by ``grove``. To evaluate them, each task holds one block
of rows and streams the groups, which avoids shuffling rows or predictions once per tree.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_list, floor, sort_array, struct

from rosterlens.learning.tree_nodes import NODE
from rosterlens.session import checkpoint_and_clean_shuffles

BLOCK_ROWS = 200_000
GROVE_BRANCHES = 24
_RESULTS_AT_ONCE = 10_000

# The only node fields needed after training.
KEPT_FIELDS = ("feature", "cut", "left", "stayers", "leavers")


def serialize_branch(nodes: np.ndarray) -> bytes:
    """Serialize and compress a branch's ``KEPT_FIELDS``. ``nodes`` must be in level order."""
    fields = {name: nodes[name] for name in KEPT_FIELDS} | {"left": nodes["left"] > 0}
    return _serialize_arrow_table(pa.table(fields))


def deserialize_branch(content: bytes) -> np.ndarray:
    """Rebuild a branch's node array from the output of ``serialize_branch``."""
    table = _deserialize_arrow_table(content)
    nodes = np.zeros(len(table), NODE)
    for name in KEPT_FIELDS:
        nodes[name] = table[name].to_numpy()
    nodes["left"] *= 2 * nodes["left"].cumsum(dtype=np.int32) - 1
    return nodes


def group_branches(branches_df: DataFrame) -> DataFrame:
    """Batch branches into groups. ``place`` must be their zero-based index in tree order."""
    group_id = floor(col("place") / GROVE_BRANCHES).alias("grove")
    branch_list = sort_array(collect_list(struct("tree", "node", "content"))).alias(
        "branches"
    )
    partitioned_df = branches_df.select(group_id, "*").repartitionByRange("grove")
    return checkpoint_and_clean_shuffles(
        partitioned_df.groupBy("grove").agg(branch_list).sortWithinPartitions("grove")
    )


def block_count(rows: DataFrame) -> int:
    """Return the number of blocks to partition ``rows`` into, as a multiple of the core count."""
    num_rows = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(num_rows / BLOCK_ROWS / num_cores))


def map_blocks_with_branches(
    blocks_df: DataFrame,
    groups_df: DataFrame,
    func: Callable[[pa.RecordBatch, Iterator[Row]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition of ``blocks_df``, passing it all branches in order."""

    def serialize_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(nonempty_batches).combine_chunks()
            yield pa.record_batch({"block": [_serialize_arrow_table(table)]})

    def process_block(pairs: Iterable[tuple[Row, Row]]) -> Iterator[tuple[bytes]]:
        pairs = iter(pairs)
        if first := next(pairs, None):
            [block] = _deserialize_arrow_table(first[0].block).to_batches()
            for result in func(
                block, _in_order(group for _, group in chain([first], pairs))
            ):
                for batch in pa.table(result).to_batches(_RESULTS_AT_ONCE):
                    yield (_serialize_arrow_table(pa.table(batch), "lz4"),)

    def deserialize_results(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in chain.from_iterable(batch["result"] for batch in batches):
            yield from _deserialize_arrow_table(result.as_buffer()).to_batches()

    # RDD.cartesian streams the groups; a DataFrame cross join would buffer them all in every task.
    pairs_rdd = blocks_df.mapInArrow(serialize_block, "block binary").rdd.cartesian(
        groups_df.coalesce(1).rdd
    )
    return (
        pairs_rdd.mapPartitions(process_block)
        .toDF("result binary")
        .mapInArrow(deserialize_results, schema)
    )


def _in_order(groups: Iterable[Row]) -> Iterator[Row]:
    for expected_id, group in enumerate(groups):
        if group.grove != expected_id:
            raise ValueError(
                f"grove {expected_id} of the forest is missing or out of order"
            )
        yield from group.branches


def _serialize_arrow_table(table: pa.Table, compression: str = "zstd") -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_arrow_table(content: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
