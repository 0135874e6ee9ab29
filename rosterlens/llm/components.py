"""Distributed union-find for computing the connected components of an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rosterlens.llm.crowds import NO_SKEWED_KEYS, SkewedKeys
from rosterlens.llm.tables import materialise

# Most rounds process only the few edges left by earlier ones. Up to this many, they avoid shuffles.
FEW_LINKS = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each bigint ``node`` of the ``(left, right)`` edges.

    A component is identified by one of its nodes. Each round assigns every node the lowest-ranked
    node of its neighbourhood as its parent, then rewrites the edges between those parents and drops
    self-loops. The ranking is reseeded every second round, so the algorithm converges in a
    logarithmic number of rounds even on long chains (Lacki, Mirrokni and Wlodarczyk, "Connected
    components at scale via local contractions").

    Neighbours are aggregated, never collected into lists, and joins on high-degree nodes and large
    components are salted. ``edges`` is read several times and should be materialised.
    """
    return _run_contraction_rounds(edges, number=0, are_few=False)


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update existing components with new edges. Both inputs should be materialised."""
    cross_edges = contract_edges(
        edges, components, SkewedKeys.of(edges, "left", "right")
    )
    cross_edges = materialise(cross_edges, "links")
    merges = _run_contraction_rounds(
        cross_edges, number=0, are_few=cross_edges.count() <= FEW_LINKS
    )
    new_nodes = merges.join(components, "node", "left_anti")
    return materialise(
        _merge_components(components, merges).unionByName(new_nodes), "components"
    )


def map_to_components(
    df: DataFrame,
    column: str,
    components: DataFrame,
    skewed_keys: SkewedKeys = NO_SKEWED_KEYS,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged.

    If the column may be skewed, pass its ``skewed_keys`` and the ``spread_by`` columns to salt on.
    """
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = skewed_keys.join(df, labels, column, spread_by, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def contract_edges(
    edges: DataFrame, components: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    # Hash the edges for salting first: relabelling can make a skewed node's edges identical.
    relabelled = edges.withColumn("link", xxhash64("left", "right"))
    for endpoint in ("left", "right"):
        relabelled = map_to_components(
            relabelled, endpoint, components, skewed_keys, ["link"]
        )
    ordered = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return relabelled.filter(col("left") != col("right")).select(*ordered).distinct()


def _run_contraction_rounds(edges: DataFrame, number: int, are_few: bool) -> DataFrame:
    """Recursively contract materialised edges into components, starting at round ``number``."""
    if are_few:
        edges = edges.coalesce(1)
        skewed_keys = NO_SKEWED_KEYS
        join_hint = broadcast
    else:
        skewed_keys = SkewedKeys.of(edges, "left", "right")
        join_hint = lambda df: df
    parents = materialise(_select_parents(edges, draw=number // 2), "parents")
    contracted = materialise(
        contract_edges(edges, join_hint(parents), skewed_keys), "links"
    )
    if not (edge_count := contracted.count()):
        return parents
    merges = _run_contraction_rounds(contracted, number + 1, edge_count <= FEW_LINKS)
    if are_few:
        return materialise(
            map_to_components(parents, "component", join_hint(merges)), "components"
        )
    return materialise(_merge_components(parents, merges), "components")


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    skewed_keys = SkewedKeys.of(components, "component")
    return map_to_components(components, "component", merges, skewed_keys, ["node"])


def _select_parents(edges: DataFrame, draw: int) -> DataFrame:
    """Select each node's parent: the lowest-ranked of the node itself and its neighbours.

    Nodes are ranked by a hash seeded with ``draw``. Seed 0 ranks by node id instead, which
    contracts a star centred on its smallest node in a single round.
    """
    endpoints = array("left", "right")
    neighbours = edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
    neighbours = neighbours.select("node", explode("ends").alias("neighbour"))
    rank = xxhash64(lit(draw), "neighbour") if draw else col("neighbour")
    return neighbours.groupBy("node").agg(min_by("neighbour", rank).alias("component"))
