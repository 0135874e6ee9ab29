"""Scoring, loss evaluation and persistence for gradient-boosted trees trained on binned data."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rosterlens.functions.matrices import from_bytes
from rosterlens.learning.bundles import FeatureBundles
from rosterlens.learning.forest import binned
from rosterlens.learning.tree_nodes import RoutingTable
from rosterlens.sources import files

# A row's margin is its leaf ``value`` summed over all trees: half the log-odds of attrition.
BOOSTED_NODE = np.dtype(
    [
        ("feature", np.int16),
        ("cut", np.int8),
        ("left", np.int32),
        ("value", float),
        ("gain", float),
    ]
)

EDGES_FILE = "edges.json"


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted ensemble of ``trees``, stored as level-order node arrays, and its bin ``edges``."""

    trees: list[np.ndarray]
    edges: list[list[float]]

    def scored(self, features_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of attrition."""
        trees, edges = self.trees, self.edges

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            bins = binned(features, edges)
            margins = sum(Walker(nodes).values(bins) for nodes in trees)
            return pa.array(np.exp(-np.logaddexp(0, -2 * margins)))

        return features_df.withColumn("probability", predict_probability("features"))

    def losses(self, rows: DataFrame, weights: tuple[float, float]) -> list[float]:
        """Return the weighted mean log loss after each boosting iteration.

        ``rows`` must have ``label`` and ``bins`` columns.
        """
        trees = self.trees
        num_features = len(self.edges)
        bundles = FeatureBundles(self.edges)

        def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loss, weight = np.zeros((2, len(trees)))
            for batch in batches:
                bins = from_bytes(batch["bins"], np.int8, num_features)
                labels = batch["label"].to_numpy()
                row_weights = np.take(weights, labels)
                margin_scale = 2.0 - 4 * labels
                margins = 0
                for tree_id, values in enumerate(
                    bundles.values(trees, bundles.codes(bins))
                ):
                    margins += values
                    loss[tree_id] += (
                        row_weights * np.logaddexp(0, margin_scale * margins)
                    ).sum()
                weight += row_weights.sum()
            yield pa.record_batch(
                {"tree": np.arange(len(trees)), "loss": loss, "weight": weight}
            )

        by_tree = rows.mapInArrow(
            sum_losses, "tree bigint, loss double, weight double"
        ).groupBy("tree")
        return [
            mean
            for _, mean in sorted(
                by_tree.agg(F.sum("loss") / F.sum("weight")).collect()
            )
        ]

    def importances(self) -> np.ndarray:
        """Return each feature's importance as its fraction of the total impurity reduction."""
        num_features = len(self.edges)
        gains = sum(
            np.bincount(nodes["feature"], nodes["gain"], num_features)
            for nodes in self.trees
        )
        return gains / (gains.sum() or 1.0)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new ``folder``: the trees as Parquet, one per row, and the edges as JSON."""
        fields = {
            name: [nodes[name].copy() for nodes in self.trees]
            for name in BOOSTED_NODE.names
        }
        trees_df = spark.createDataFrame(
            pa.table({"tree": np.arange(len(self.trees)), **fields})
        )
        trees_df.write.parquet(f"{folder}/trees")
        files.write_json(spark, f"{folder}/{EDGES_FILE}", self.edges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        table = spark.read.parquet(f"{folder}/trees").toArrow().sort_by("tree")
        trees = [np.zeros(len(left), BOOSTED_NODE) for left in table["left"]]
        for name in BOOSTED_NODE.names:
            for nodes, list_scalar in zip(trees, table[name], strict=True):
                nodes[name] = list_scalar.values
        return cls(trees, files.read_json(spark, f"{folder}/{EDGES_FILE}"))


class Walker:
    """Vectorized traversal of one tree. Every row takes as many steps as the tree's depth."""

    def __init__(self, nodes: np.ndarray):
        self._routes = RoutingTable(nodes)
        self._values = nodes["value"].copy()
        self._depth, num_visited = 0, 1
        while num_visited < len(nodes):
            self._depth = self._depth + 1
            num_visited = nodes["left"][:num_visited].max() + 2

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        offsets = np.arange(0, bins.size, bins.shape[1])
        node_ids = np.zeros(len(bins), np.intp)
        for _ in range(self._depth):
            node_ids = self._routes.step(bins, offsets, node_ids)
        return node_ids

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        return self._values.take(self.leaves(bins))
