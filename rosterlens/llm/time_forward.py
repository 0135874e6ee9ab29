"""Subtree aggregation over a large tree using time-forward processing (Chiang et al., 1995).

Spark sorts the nodes by descending depth. In a single pass, each node pops its children's totals
from a priority queue and pushes its own totals for its parent. The number of passes is independent
of the tree height, and no pass holds a whole shard or all of a node's children in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from rosterlens.llm.spilling_queue import SpillingQueue
from rosterlens.llm.tables import materialise

QUEUE_ITEMS = 200_000

CHILDREN = "n_children"

# Each row is either a node or a placeholder that aggregates ``siblings`` from other shards.
_PLACE = ["shard", "depth", "node", "parent", "parent_depth", "siblings"]


def subtree_totals(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Replace the bigint ``sum_cols`` with their subtree totals and add ``n_children``.

    ``nodes`` is a materialised table with binary ``node`` and ``parent`` (null for the root)
    columns and a ``depth``. The tree is split into connected shards, and ``shard`` holds the root
    of each node's shard. Other columns are preserved.

    Totals are propagated within each shard, then across shard roots, then within each shard again
    with the totals of its descendant shards included. Only the roots of non-leaf shards are
    processed in a single task, so there should be far fewer of them than nodes.
    """
    rows = nodes.withColumns({"parent_depth": col("depth") - 1, "siblings": lit(1)})
    local = _sweep_partitions(
        rows.select(*_PLACE, *sum_cols).repartition("shard"), sum_cols
    )
    roots = local.filter(col("node") == col("shard")).groupBy(
        "parent", "parent_depth", "depth"
    )
    parents = nodes.select(col("node").alias("parent"), "shard")
    subtotals = materialise(
        roots.agg(*_sums("siblings", *sum_cols)).join(parents, "parent"), "tops"
    )
    for placeholders in (
        subtotals,
        _descendant_shard_totals(nodes, subtotals, sum_cols),
    ):
        rows = rows.unionByName(placeholders, allowMissingColumns=True)
    totals = _sweep_partitions(rows.repartition("shard"), sum_cols)
    return totals.filter(col("node").isNotNull()).drop("parent_depth", "siblings")


def propagate_totals(
    rows: Iterable[tuple], queue: SpillingQueue
) -> Iterator[list[int]]:
    """Yield the child count and subtree totals for each row.

    Rows contain the ``_PLACE`` columns followed by the values to sum, and are sorted by shard,
    descending depth and node. The queue uses the same order, so the messages for the current node
    are always at its head.
    """
    for shard, depth, node, parent, parent_depth, siblings, *values in rows:
        totals = [0, *values]
        while queue and queue.least()[:2] == (-depth, node):
            totals = list(map(add, totals, queue.pop()[2:]))
        if node != shard and parent is not None:
            queue.push((-parent_depth, parent, siblings, *totals[1:]))
        yield totals


def _descendant_shard_totals(
    nodes: DataFrame, subtotals: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute the totals that each shard root passes to its parent from its descendant shards.

    ``subtotals`` already aggregates the child shards of each node, so the many leaf shards never
    enter the queue.
    """
    roots = nodes.filter(col("node") == col("shard")).select("shard", "parent", "depth")
    non_leaf = materialise(
        roots.join(subtotals.groupBy("shard").agg(*_sums(*sum_cols)), "shard"), "tops"
    )
    parents = subtotals.select("parent", "shard").join(
        non_leaf.select("shard", "depth"), "shard"
    )
    tree = non_leaf.withColumnsRenamed({"parent": "hook", "shard": "node"}).join(
        parents.select("parent", "shard", "depth").toDF(
            "hook", "parent", "parent_depth"
        ),
        "hook",
    )
    single_partition = tree.withColumns(
        {"shard": lit(b""), "siblings": lit(0)}
    ).repartition(1)
    return _sweep_partitions(single_partition, sum_cols).select(
        col("parent").alias("shard"),
        col("hook").alias("parent"),
        (col("depth") - 1).alias("parent_depth"),
        "depth",
        "siblings",
        *sum_cols,
    )


def _sweep_partitions(rows: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sort each partition and propagate its totals bottom-up in a single pass."""
    base_df = rows.drop(*sum_cols)
    total_cols = [CHILDREN, *sum_cols]
    base_cols = base_df.columns
    max_in_memory = QUEUE_ITEMS

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(max_in_memory)
        for batch in filter(len, batches):
            values = zip(
                *batch.select([*_PLACE, *sum_cols]).to_pydict().values(), strict=True
            )
            totals = [
                pa.array(total, pa.int64())
                for total in zip(*propagate_totals(values, queue))
            ]
            yield pa.record_batch(
                batch.select(base_cols).columns + totals, base_cols + total_cols
            )

    schema = base_df.withColumns(
        {name: lit(None).cast("bigint") for name in total_cols}
    ).schema
    return rows.sortWithinPartitions("shard", desc("depth"), "node").mapInArrow(
        sweep, schema
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
