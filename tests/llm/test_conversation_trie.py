"""Tests for the conversation trie. All chat turns here are synthetic."""

import hashlib
import heapq
import random
from collections import defaultdict

import pyarrow as pa

from rosterlens.llm import conversation_trie as tries
from rosterlens.llm import id_digests, time_forward
from rosterlens.llm.conversation_trie import build_conversation_trie
from rosterlens.llm.queries import trie_report
from rosterlens.llm.spilling_queue import SpillingQueue
from rosterlens.llm.turn_prefixes import turn_prefixes
from tests.llm.made_up import (
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

TURNS_SCHEMA = pa.struct(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def group_conversations(rows):
    """Map each conversation ID to its (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations):
    """Yield the expected report rows by comparing all prefixes pairwise."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(member_id)
            for member_id in ids
            if len(conversations[member_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
            len(set(subtree).difference(parents)),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def make_edge_case_turns():
    """Build turns with nulls in every column, ties, duplicates, and blank and very long texts."""
    return [
        (None, 0, "user", "no conversation"),
        (-7, None, None, None),
        (-7, -1, "user", "hello there"),
        (-6, 5, "", ""),
        (-5, 0, "user", "b"),
        (-5, 0, "user", "a"),
        (-5, 0, "user", "a"),
        (-4, 1, "user", "a"),
        (-3, 1, "use", "ra"),
        (2**63 - 1, 0, "user", generate_text("long", 100_000)),
        (-(2**63), 0, "user", generate_text("long", 100_000)),
        (-2, 0, "üser", " \t\r\n😀\x00 é\v"),
    ]


def test_spilling_queue_matches_heapq_with_frequent_spills():
    rng = random.Random(1)
    queue = SpillingQueue(most_in_memory=3)
    heap = []
    for step in range(30_000):
        if heap and rng.random() < (0.2 if step < 10_000 else 0.7):
            assert queue.least() == heap[0] and queue.pop() == heapq.heappop(heap)
        else:
            queue.push(item := (rng.randrange(500), b"node"))
            heapq.heappush(heap, item)
        assert (
            bool(queue) == bool(heap)
            and len(queue._heap) <= 3
            and len(queue._runs) < 48
        )


def test_nodes_match_brute_force_across_many_small_shards(spark, monkeypatch):
    monkeypatch.setattr(tries, "SMALLEST_SHARD_SIDE", 2)
    monkeypatch.setattr(time_forward, "QUEUE_ITEMS", 2)
    monkeypatch.setattr(id_digests, "IDS_PER_PIECE", 3)
    rng = random.Random(2)
    replies = ["yes"] * 8 + ["not at all", "tell me more please"]
    lengths = [rng.choice([1, 2, 3, 5, 8, 40]) for _ in range(120)]
    rows = [
        (c, t, "user", rng.choice(replies))
        for c, n in enumerate(lengths)
        for t in range(n)
    ]
    rows += make_edge_case_turns()
    turns_df = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    conversations_df = table(spark, [(500,), (500,), (3,), (None,)], TURNS_SCHEMA)
    actual = trie_report(build_conversation_trie(turns_df, conversations_df)).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force(group_conversations(rows) | {500: []})
    )


def test_conversations_can_be_reconstructed_from_trie(spark):
    rows = make_edge_case_turns()
    trie = build_conversation_trie(table(spark, rows, TURNS_SCHEMA))
    nodes = {bytes(row["node"]): row for row in trie.with_texts().collect()}
    reconstructed = defaultdict(list)
    for conv_id, _, node in trie.ends.collect():
        while (row := nodes[bytes(node)])["parent"] is not None:
            reconstructed[conv_id].insert(0, (row["role"], row["text"]))
            node = row["parent"]
    assert reconstructed == group_conversations(rows) and row["n_nodes"] == len(nodes)


def test_identical_long_conversations_share_nodes_across_partitions(spark):
    rows = [
        (conv, turn, "user", f"turn {turn}")
        for conv in (1, 2, 3)
        for turn in range(1500)
    ]
    prefixes_df = turn_prefixes(table(spark, rows, TURNS_SCHEMA))
    assert len(prefixes_df.inputFiles()) == 4
    node_counts = (
        prefixes_df.groupBy("depth", "node").count().select("depth", "count").collect()
    )
    assert sorted(node_counts) == [(depth, 3) for depth in range(1, 1501)]


def test_empty_input_produces_no_nodes(spark):
    assert trie_report(
        build_conversation_trie(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
