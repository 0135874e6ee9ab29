"""Scoring, explanation and persistence for a fitted random forest."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rosterlens.functions.matrices import from_bytes, from_lists, to_bytes, to_lists
from rosterlens.learning.branches import (
    KEPT_FIELDS,
    block_count,
    map_blocks_with_branches,
    deserialize_branch,
)
from rosterlens.learning.tree_nodes import (
    NODE,
    RoutingTable,
    traverse_to_leaves,
    impurity_gains,
    leaver_fractions,
)
from rosterlens.session import checkpoint_and_clean_shuffles
from rosterlens.sources import files

_NODES_PER_ROW = 65_536
_BINNING_BATCH_SIZE = 2500


class TraversalSegment(NamedTuple):
    """Part of a tree traversal: ``at`` indexes ``nodes`` for the ``rows``, all at one ``depth``."""

    nodes: np.ndarray
    routes: RoutingTable
    shares: np.ndarray
    rows: np.ndarray
    at: np.ndarray
    depth: int


# The segments of each tree. A segment's rows must be routed to leaves before requesting the next.
Traversals = Iterator[Iterator[TraversalSegment]]


@dataclass(frozen=True)
class Forest:
    """A fitted forest: ``nodes`` (roots first), the number of ``trees`` and feature bin ``edges``.

    In a large forest, ``nodes`` holds only the top nodes; the rest are in the ``groves`` DataFrame.
    """

    nodes: np.ndarray
    trees: int
    edges: list[list[float]]
    groves: DataFrame | None = None

    def scored(self, features_df: DataFrame) -> DataFrame:
        """Add the attrition ``probability``, the mean per-tree prediction for ``features``."""
        num_trees = self.trees

        def predict_probability(bins: np.ndarray, traversals: Traversals) -> pa.Array:
            return pa.array(sum(predict_per_tree(bins, traversals)) / num_trees)

        return self._with_column(
            features_df, "probability", predict_probability, "double"
        )

    def base_probability(self) -> float:
        """Return the mean probability at the root nodes, before any split."""
        return float(leaver_fractions(self.nodes[: self.trees]).mean())

    def explained(
        self, features_df: DataFrame, source_indices: Sequence[int], width: int
    ) -> DataFrame:
        """Add an ``explanation`` struct with the ``probability`` and ``width`` ``contributions``.

        Each split on a row's decision paths attributes the change in leaver fraction to its source
        feature, so the contributions sum to the probability minus the base probability.
        """
        num_trees = self.trees
        feature_to_source = np.array(source_indices)

        def explain(bins: np.ndarray, traversals: Traversals) -> pa.Array:
            (total, predictions), contributions = np.zeros((2, len(bins))), np.zeros(
                len(bins) * width
            )
            for segments in traversals:
                for nodes, _, fractions, row_ids, node_ids, _ in segments:
                    for active_rows, parents, children in traverse_to_leaves(
                        nodes, bins, row_ids, node_ids
                    ):
                        offsets = (
                            active_rows * width
                            + feature_to_source[nodes["feature"][parents]]
                        )
                        np.add.at(
                            contributions,
                            offsets,
                            fractions[children] - fractions[parents],
                        )
                    predictions[row_ids] = fractions[node_ids]
                total += predictions
            fields = pa.array(total / num_trees), to_lists(
                contributions.reshape(-1, width) / num_trees
            )
            return pa.StructArray.from_arrays(fields, ["probability", "contributions"])

        return_type = "struct<probability: double, contributions: array<double>>"
        return self._with_column(features_df, "explanation", explain, return_type)

    def walked(
        self,
        df: DataFrame,
        batch_fn: Callable[
            [pa.RecordBatch, np.ndarray, Traversals], Iterable[pa.RecordBatch]
        ],
        schema: str,
        along: str | None = None,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch of a checkpointed ``df``, its ``bins`` and traversals.

        If repartitioning is needed, rows are range-partitioned by the ``along`` column when given.
        """
        nodes = self.nodes
        num_trees = self.trees
        num_features = len(self.edges)

        def process_batch(
            batch: pa.RecordBatch, branches: Iterable[Row] = ()
        ) -> Iterable[pa.RecordBatch]:
            bins = from_bytes(batch["bins"], np.int8, num_features)
            return batch_fn(
                batch, bins, _traverse_trees(nodes, num_trees, len(bins), branches)
            )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from process_batch(batch)

        if self.groves is None:
            return df.mapInArrow(process_partition, schema)
        num_blocks = block_count(df)
        blocks_df = (
            df.repartitionByRange(num_blocks, along)
            if along
            else df.repartition(num_blocks)
        )
        return map_blocks_with_branches(blocks_df, self.groves, process_batch, schema)

    def importances(self) -> np.ndarray:
        """Return the impurity-based feature importances."""
        num_features = len(self.edges)

        def sum_branch_gains(row: Row) -> np.ndarray:
            return sum(
                impurity_gains(deserialize_branch(branch.content), num_features)
                for branch in row.branches
            )

        branch_gains = (
            []
            if self.groves is None
            else self.groves.rdd.map(sum_branch_gains).collect()
        )
        return sum(branch_gains, impurity_gains(self.nodes, num_features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to a new directory at ``path``, packing many nodes per Parquet row."""
        offsets = np.append(
            np.arange(0, len(self.nodes), _NODES_PER_ROW), len(self.nodes)
        )
        fields = {
            key: pa.ListArray.from_arrays(offsets, self.nodes[key])
            for key in KEPT_FIELDS
        }
        nodes_df = spark.createDataFrame(
            pa.table({"first_node": offsets[:-1], **fields})
        )
        nodes_df.write.parquet(f"{path}/nodes")
        metadata = {"trees": self.trees, "edges": self.edges}
        if self.groves is not None:
            self.groves.write.option("maxRecordsPerFile", 1).parquet(f"{path}/groves")
            metadata["groves"] = "groves"
        files.write_json(spark, f"{path}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a forest saved under ``path``."""
        nodes_table = (
            spark.read.parquet(f"{path}/nodes").toArrow().sort_by("first_node")
        )
        fields = {
            name: nodes_table[name].combine_chunks().flatten() for name in KEPT_FIELDS
        }
        nodes = np.zeros(len(fields["left"]), NODE)
        for name, values in fields.items():
            nodes[name] = values
        metadata = files.read_json(spark, f"{path}/forest.json")
        if "groves" in metadata:
            branch_groups_df = spark.read.parquet(f"{path}/{metadata['groves']}")
            metadata["groves"] = checkpoint_and_clean_shuffles(
                branch_groups_df.orderBy("grove")
            )
        return cls(nodes, **metadata)

    def _with_column(
        self,
        features_df: DataFrame,
        output_col: str,
        compute: Callable[[np.ndarray, Traversals], pa.Array],
        kind: str,
    ) -> DataFrame:
        """Add a computed column. Large forests use bins as the join key, so rows need no ID."""
        nodes = self.nodes
        num_trees = self.trees
        edges = self.edges

        def compute_from_features(features: pa.Array) -> pa.Array:
            return compute(
                binned(features, edges),
                _traverse_trees(nodes, num_trees, len(features)),
            )

        def compute_with_join_key(
            batch: pa.RecordBatch, bins: np.ndarray, traversals: Traversals
        ) -> list[pa.RecordBatch]:
            return [
                pa.record_batch(
                    {"_bins": batch["bins"], "_result": compute(bins, traversals)}
                )
            ]

        if self.groves is None:
            return features_df.withColumn(
                output_col, arrow_udf(compute_from_features, kind)("features")
            )
        distinct_bins_df = checkpoint_and_clean_shuffles(
            features_df.select(bin_features(edges)).distinct()
        )
        results_df = self.walked(
            distinct_bins_df, compute_with_join_key, f"_bins binary, _result {kind}"
        ).hint("merge")
        joined_df = features_df.withColumn("_bins", bin_features(edges)).join(
            results_df, "_bins", "left"
        )
        return joined_df.withColumn(output_col, col("_result")).drop("_bins", "_result")


def binned(features: pa.Array, edges: list[list[float]]) -> np.ndarray:
    """Return the bin index of every value in the feature vectors."""
    vectors = from_lists(features)
    bins = np.empty((len(features), len(edges)), np.int8)
    edge_arrays = [np.array(col_edges)[:, None] for col_edges in edges]
    # With so few edges, comparing against all of them is several times faster than binary search.
    for start in range(0, len(bins), _BINNING_BATCH_SIZE):
        rows = slice(start, start + _BINNING_BATCH_SIZE)
        for col_bins, values, col_edges in zip(
            bins[rows].T, vectors[rows].T, edge_arrays, strict=True
        ):
            col_bins[:] = len(col_edges) - (values.copy() <= col_edges).view(
                np.int8
            ).sum(axis=0, dtype=np.int8)
    return bins


def bin_features(edges: list[list[float]]) -> Column:
    """Discretise ``features`` into a binary ``bins`` column with one byte per feature."""
    binning_udf = arrow_udf(
        lambda features: to_bytes(binned(features, edges)), "binary"
    )
    return binning_udf("features").alias("bins")


def predict_per_tree(bins: np.ndarray, traversals: Traversals) -> Iterator[np.ndarray]:
    """Yield each tree's attrition probabilities for all rows."""
    for segments in traversals:
        predictions = np.empty(len(bins))
        for _, routing_table, fractions, row_ids, node_ids, _ in segments:
            node_ids[:] = routing_table.leaves(bins, row_ids, node_ids)
            predictions[row_ids] = fractions[node_ids]
        yield predictions


def _traverse_trees(
    top_nodes: np.ndarray, num_trees: int, num_rows: int, branches: Iterable[Row] = ()
) -> Traversals:
    """Return each tree's traversal segments: ``top_nodes`` first, then one branch at a time."""
    fractions, all_row_ids, branches = (
        leaver_fractions(top_nodes),
        np.arange(num_rows),
        iter(branches),
    )
    routing_table, branch = RoutingTable(top_nodes), next(branches, None)

    def iter_segments(tree_id: int) -> Iterator[TraversalSegment]:
        nonlocal branch
        node_ids = np.full(num_rows, tree_id)
        yield TraversalSegment(
            top_nodes, routing_table, fractions, all_row_ids, node_ids, 0
        )
        while branch and branch.tree == tree_id:
            if len(row_ids := np.flatnonzero(node_ids == branch.node)):
                nodes, depth = deserialize_branch(branch.content), int(
                    top_nodes["depth"][branch.node]
                )
                roots = np.zeros_like(row_ids)
                yield TraversalSegment(
                    nodes,
                    RoutingTable(nodes),
                    leaver_fractions(nodes),
                    row_ids,
                    roots,
                    depth,
                )
            branch = next(branches, None)

    return map(iter_segments, range(num_trees))
