from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterlens.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.made_up import (
    make_edge_case_rows,
    sort_rows,
    table,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots) for slots in slots_by_shard.values()]


def reference_shard_assignments(positions, shards):
    """Return each key's (shard, slot), probing the ring clockwise if its primary shard is full."""
    ring = Ring.of(shards, 256)
    loads = Counter()
    assignments = {}
    capacities = [
        len(positions) // shards + (shard < len(positions) % shards)
        for shard in range(shards)
    ]
    for max_probes in (1, len(ring.owners)):
        for key in sorted(positions.keys() - assignments.keys(), key=positions.get):
            start_index = bisect_left(ring.positions, positions[key])
            for shard in np.roll(ring.owners, -start_index)[:max_probes].tolist():
                if loads[shard] < capacities[shard]:
                    assignments[key] = (shard, loads[shard])
                    loads[shard] += 1
                    break
    return assignments


def test_keys_overflow_clockwise_when_shard_is_full():
    ring = Ring(np.arange(4), owners=np.array([0, 1, 2, 1]))
    placements = ring.place(np.array([0, 1, 8, 3]), capacities=[4, 4, 4])
    assert placements == [(0, 1, 0), (1, 2, 0), (5, 0, 0), (9, 1, 1)]


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.16), (0.25, 0.11)])
def test_loads_are_bounded_and_adding_a_shard_moves_few_rows(spark, slack, most_moved):
    ids = spark.range(20_003).toDF("doc_id")
    before, after = (
        assign_shards(ids, shards, slack=slack).collect() for shards in (10, 11)
    )
    loads = assert_contiguous_slots(before)
    assert max(loads) <= (2501 if slack else min(loads) + 1)
    unchanged = {row[:2] for row in before} & {row[:2] for row in after}
    assert 1 - len(unchanged) / 20_003 < most_moved


def test_balances_edge_case_rows_and_skewed_key_regardless_of_partitioning(spark):
    rows = make_edge_case_rows() + [(7, f"copy {i % 5}", None) for i in range(100)]
    documents = with_conflicting_columns(table(spark, rows))
    result = assign_shards(documents.selectExpr("*", "'old' AS shard"), 6)
    assert result.columns == [*documents.columns, "shard", "slot"]
    result = result.collect()
    assert assert_contiguous_slots(result) == [19] * 6
    assert Counter(row[:3] for row in result) == Counter(rows)
    repartitioned = assign_shards(
        with_conflicting_columns(table(spark, rows[::-1], partitions=1)), 6
    )
    assert sort_rows(repartitioned.collect()) == sort_rows(result)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(900).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(300))
