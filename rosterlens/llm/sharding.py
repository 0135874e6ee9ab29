"""Shard assignment using consistent hashing with bounded loads.

Implements the method of Mirrokni, Thorup and Zadimoghaddam (2018). All keys on an arc of the hash
ring share the same probe sequence, so placements are computed from one count per arc, regardless
of the number of rows. Each row then looks up its placement by its rank along the ring.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pandas_udf,
    struct,
    xxhash64,
)

from rosterlens.llm.corpus import ROW
from rosterlens.llm.text_arrays import mix64
from rosterlens.operators.ordered import with_row_numbers


class Placement(NamedTuple):
    """Maps rows from ``first_rank`` up to the next placement to consecutive slots in a shard."""

    first_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class Ring:
    """Hash ring of virtual nodes in clockwise order. Each arc ends at its node, inclusive."""

    positions: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring. Each shard's nodes are positioned independently to limit data movement."""
        owners, replicas = np.divmod(np.arange(shards * virtual_nodes), virtual_nodes)
        positions = mix64(owners << 32 | replicas).view(np.int64)
        order = np.argsort(positions)
        # Add a final wraparound arc, owned by the first node.
        max_position = np.iinfo(np.int64).max
        return cls(
            np.append(positions[order], max_position),
            owners[np.append(order, order[0])],
        )

    def place(self, arc_sizes: np.ndarray, capacities: list[int]) -> list[Placement]:
        """Assign each arc's rows to its owner, then overflow clockwise to shards with capacity."""
        owners = self.owners.tolist()
        pending = arc_sizes.tolist()
        end_ranks = np.cumsum(arc_sizes).tolist()
        loads, placements = [0] * len(capacities), []

        def assign_rows(arc: int, shard: int) -> None:
            if n_assigned := min(pending[arc], capacities[shard] - loads[shard]):
                placements.append(
                    Placement(end_ranks[arc] - pending[arc], shard, loads[shard])
                )
                pending[arc] -= n_assigned
                loads[shard] += n_assigned

        for arc, owner in enumerate(owners):
            assign_rows(arc, owner)
        for arc in range(len(owners)):
            node = arc
            while pending[arc]:
                node = (node + 1) % len(owners)
                assign_rows(arc, owners[node])
        return sorted(placements)


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` to each row, and a contiguous zero-based ``slot`` within it.

    A key maps to the next virtual node clockwise; if that shard is full, it overflows to the next
    one with capacity. With no ``slack``, shard row counts differ by at most one. Otherwise a shard
    holds up to ``1 + slack`` times the mean, rounded up, and fewer rows move when shards are added.

    Only the key is interpreted, so texts may be null, empty or long. Null is a valid key. Duplicate
    rows and rows that share a key each get a slot and overflow as usual, in a deterministic order.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input
    returns no rows.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack at least 0"
        )
    spark = df.sparkSession
    ring = Ring.of(shards, virtual_nodes)
    row_struct = struct("*").dropFields("shard", "slot")
    hashed = df.select(
        row_struct.alias(ROW), xxhash64(key).alias("position")
    ).withColumns(
        {
            "content": xxhash64(col(ROW).cast("string")),
            "copy": monotonically_increasing_id(),
        }
    )
    ranked = with_row_numbers(hashed, ["position", "content", "copy"], "number")

    arc = _count_below(spark, ring.positions, col("position"))
    counts = ranked.groupBy(arc.alias("arc")).count().toArrow()
    arc_sizes = np.zeros(len(ring.positions), np.int64)
    arc_sizes[counts["arc"].to_numpy()] = counts["count"].to_numpy()
    placements = ring.place(arc_sizes, _capacities(int(arc_sizes.sum()), shards, slack))
    assigned = ranked.withColumn(
        "seat", _placement_for_rank(spark, placements, col("number") - 1)
    )
    return assigned.select(f"{ROW}.*", "seat.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with rows sorted by slot.

    A large shard is written by multiple tasks; its file names sort in slot order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def _count_below(spark: SparkSession, boundaries: np.ndarray, value: Column) -> Column:
    broadcast = spark.sparkContext.broadcast(boundaries)

    @pandas_udf("bigint")
    def count_below(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(broadcast.value, values.to_numpy()))

    return count_below(value)


def _placement_for_rank(
    spark: SparkSession, placements: list[Placement], rank: Column
) -> Column:
    """Look up a rank's shard and slot. The broadcast holds at most arcs + shards placements."""
    broadcast = spark.sparkContext.broadcast(
        np.array(placements, np.int64).reshape(-1, 3).T.copy()
    )

    @pandas_udf("shard int, slot bigint")
    def lookup_placement(ranks: pd.Series) -> pd.DataFrame:
        first_ranks, shards, first_slots = broadcast.value
        idx = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        slots = first_slots[idx] + ranks.to_numpy() - first_ranks[idx]
        return pd.DataFrame({"shard": shards[idx].astype(np.int32), "slot": slots})

    return lookup_placement(rank)
