"""Build a prefix trie of conversations and compute the savings from prefix sharing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from rosterlens.llm.tables import (
    MEMBERS,
    join_groups,
    materialise,
    materialise_with_cleanup,
)
from rosterlens.llm.time_forward import CHILDREN, subtree_totals
from rosterlens.llm.turn_prefixes import EMPTY_PREFIX, turn_prefixes

SMALLEST_SHARD_SIDE = 32


@dataclass(frozen=True)
class ConversationTrie:
    """Trie ``nodes``, each conversation's terminal node (``ends``), and the numbered ``turns``."""

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null at the root).

        Together with ``ends``, this represents every conversation with shared turns deduplicated.
        """
        texts = self.turns.select("conv_id", "depth", "role", "text")
        return self.nodes.join(texts.hint("merge"), ["conv_id", "depth"], "left")


def build_conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> ConversationTrie:
    """Build a prefix trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each distinct prefix of turns is a node, starting with the empty prefix at ``depth`` 0. A node's
    members are the conversations with that prefix. ``conversations`` may supply additional
    ``conv_id`` values; those without turns belong only to the root. Node columns:

    - ``node`` and ``parent``: prefix hashes. The root's parent is null.
    - ``conv_id`` and ``parent_conv_id``: the smallest member ids of the node and its parent.
    - ``n_convs``, ``n_ends`` and ``n_children``: counts of members, members that end at this node,
      and child nodes.
    - ``n_words``: the word count of the last turn, split on ASCII whitespace.
    - ``n_nodes``, ``n_leaves`` and ``saved_tokens``: subtree totals, including the node itself.
      ``saved_tokens`` counts the words saved by processing each node once instead of per member.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. Texts and conversations are not truncated, other columns are ignored,
    and empty input produces no nodes.
    """
    turns = turn_prefixes(turns)
    steps = materialise(turns.select("conv_id", "depth", "node", "n_words"), "steps")
    visited = (
        steps
        if conversations is None
        else steps.unionByName(_root_paths(conversations))
    )
    last = F.max(struct("depth", "node")).alias("last")
    ends = materialise(
        visited.groupBy("conv_id").agg(last).select("conv_id", "last.*"), "ends"
    )
    side = max(SMALLEST_SHARD_SIDE, round(steps.count() ** (1 / 3)))
    paths = steps.unionByName(_root_paths(ends))
    return ConversationTrie(
        materialise_with_cleanup(lambda: _aggregate_nodes(paths, ends, side), "trie"),
        ends,
        turns,
    )


def _root_paths(conversations: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    return conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        zero.alias("depth"),
        lit(EMPTY_PREFIX).alias("node"),
        zero.alias("n_words"),
    )


def _aggregate_nodes(paths: DataFrame, ends: DataFrame, side: int) -> DataFrame:
    visits = paths.select("node", "conv_id").unionByName(ends.select("node"), True)
    node_stats = visits.groupBy("node").agg(
        count("conv_id").alias(MEMBERS),
        count_if(col("conv_id").isNull()).alias("n_ends"),
        F.min("conv_id").alias("smallest"),
    )
    with_stats = join_groups(
        paths, materialise(node_stats, "nodes"), ["node"], ["conv_id"]
    )
    metrics = {
        "n_nodes": lit(1).cast("bigint"),
        "n_leaves": (col("n_ends") == col(MEMBERS)).cast("bigint"),
        "saved_tokens": (col(MEMBERS) - 1) * col("n_words"),
    }
    totals = subtree_totals(
        _shard_nodes(with_stats, side).withColumns(metrics), list(metrics)
    )
    return totals.withColumnRenamed(MEMBERS, "n_convs").select(
        *("node", "parent", "conv_id", "depth", "parent_conv_id"),
        *("n_convs", "n_ends", CHILDREN, "n_words", *metrics),
    )


def _shard_nodes(paths: DataFrame, side: int) -> DataFrame:
    """Return one row per node, taken from its smallest member's path, with its parent and shard.

    A shard is a connected part of the trie with at most ``side`` members and ``side`` levels; a
    node with more members gets its own shard. When ``side`` is the cube root of the turn count,
    each shard and the tree of non-leaf shards have at most roughly ``side`` squared nodes.
    """
    depth, band = col("depth"), col("band")
    # Copy the last row of each depth band into the next band, whose first row needs it for lag().
    bands = explode(sequence(floor(depth / side), floor((depth + 1) / side)))
    window = Window.partitionBy("conv_id", "band").orderBy("depth")
    in_band = floor(depth / side) == band
    shard_root = first(
        when(in_band & (col(MEMBERS) <= side), col("node")), ignorenulls=True
    )
    sharded = paths.withColumn("band", bands).withColumns(
        {
            "parent": lag("node").over(window),
            "parent_conv_id": lag("smallest").over(window),
            "shard": coalesce(shard_root.over(window), "node"),
        }
    )
    return sharded.filter(in_band & (col("conv_id") == col("smallest"))).drop(
        "band", "smallest"
    )
