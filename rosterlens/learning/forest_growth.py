"""Train a random forest with a stratified bootstrap sample of configurable size for each tree.

MLlib's random forest samples all rows uniformly and needs several jobs per level of a deep tree.
This implementation follows PLANET (Panda et al. 2009), with each pass over the data shared by all
trees. For large nodes, tasks compute histograms that are summed to find the split. Once a node's
sample fits in one task, it is shuffled there and the whole subtree is trained locally. Both paths
produce the same trees. Subtrees stay in a DataFrame unless the forest is small; see ``branches``.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from rosterlens.functions.draws import uniform
from rosterlens.functions.matrices import from_bytes, from_lists
from rosterlens.learning.bootstrap import Bootstrap
from rosterlens.learning.branches import (
    group_branches,
    serialize_branch,
    deserialize_branch,
)
from rosterlens.learning.forest import (
    Forest,
    Traversals,
    bin_features,
    predict_per_tree,
)
from rosterlens.learning.sampling import ClassSizes
from rosterlens.learning.tree_nodes import (
    BINS,
    NODE,
    RoutingTable,
    can_split,
    filled,
    attach_subtrees,
    grow_subtree,
    histograms,
    int_dtype_for,
    rebase_subtree,
    node_positions,
    split,
    tree_indices,
    sample_features,
)
from rosterlens.operators.ordered import with_row_numbers
from rosterlens.session import checkpoint_and_clean_shuffles, lock_if_large

# Approximate number of rows sampled to compute quantile bin edges, as in MLlib.
EDGE_SAMPLE = 10_000

# Per-task limits: the sample size of a locally trained node, and the number of node histograms.
GATHERED_DRAWS = 200_000
COUNTED_NODES = 4096

# Approximate number of samples shuffled per core in a batch. Each batch is freed before the next.
DRAWS_PER_CORE = 4_000_000

# Forests up to this size are shipped with the scoring tasks. Larger ones stay in a DataFrame.
LARGEST_FOREST_BYTES = 32 * 1024 * 1024
DEEPEST = 100

_ROWS_AT_ONCE = 5000
_ROWS_PER_TASK = 500_000
_TASKS_PER_CORE = 3


class BinnedDataset:
    """Reusable forest training data: labelled, numbered rows binned to one byte per feature.

    ``sizes`` holds the class counts and ``draws`` the per-class sample sizes of each tree. A tree's
    sample depends on the seed, its index and the data, but not on partitioning or the tree count.
    """

    def __init__(
        self, vectors: DataFrame, sizes: ClassSizes, draws: ClassSizes, seed: int
    ):
        self.sizes = tuple(sizes)
        self.draws = tuple(draws)
        self.seed = seed
        self.edges = edges = _compute_bin_edges(vectors, sum(sizes), seed)
        rows = checkpoint_and_clean_shuffles(
            vectors.select("employee_id", "label", bin_features(edges))
        )
        sort_columns = ["label", "employee_id", "bins"]
        num_cores = _get_default_parallelism(rows)
        self._rows = with_row_numbers(rows, sort_columns, "number")
        if sum(draws) > GATHERED_DRAWS // num_cores:
            # Minority rows are sampled far more often. Give each task both classes to avoid skew.
            block_id = floor((col("number") - 1) / _ROWS_AT_ONCE)
            num_partitions = num_cores * math.ceil(
                sum(sizes) / _ROWS_PER_TASK / num_cores
            )
            repartitioned_df = self._rows.repartitionById(
                num_partitions, (block_id % num_partitions).cast("int")
            )
            self._rows = checkpoint_and_clean_shuffles(
                repartitioned_df.sortWithinPartitions("number")
            )

    def forest(self, trees: int, depth: int, weights: tuple[float, float]) -> Forest:
        """Train a forest, using ``weights`` as the (stayer, leaver) class weights."""
        if trees < 1 or not 0 <= depth <= DEEPEST or min(weights) <= 0:
            raise ValueError(
                f"a forest needs a tree, positive weights and a depth to {DEEPEST}"
            )
        nodes = np.zeros(trees, NODE)
        nodes["stayers"], nodes["leavers"] = np.multiply(weights, self.draws)
        nodes["key"] = np.random.SeedSequence(self.seed % 2**64).generate_state(
            trees, np.uint64
        )
        weights = np.array(weights)
        # For shallow trees with large samples, histograms at every level cost less than a shuffle.
        histograms_only = (
            sum(self.draws) > GATHERED_DRAWS and trees * 2**depth <= 2 * COUNTED_NODES
        )
        pending_ids = np.flatnonzero(can_split(nodes, depth))
        local_ids = np.zeros(0, int)
        while True:
            fits_in_task = _sample_sizes(nodes[pending_ids], weights) <= (
                0 if histograms_only else GATHERED_DRAWS
            )
            local_ids = np.append(local_ids, pending_ids[fits_in_task])
            large_ids = pending_ids[~fits_in_task]
            if not len(large_ids):
                return self._finished(nodes, trees, local_ids, weights, depth)
            histogram_ids = large_ids[:COUNTED_NODES]
            first_child_id = len(nodes)
            splits = self._one_pass(nodes, histogram_ids, False, weights, depth)
            nodes = _attach_branches(nodes, splits)
            child_ids = first_child_id + np.flatnonzero(
                can_split(nodes[first_child_id:], depth)
            )
            pending_ids = np.append(large_ids[COUNTED_NODES:], child_ids)

    def out_of_bag(self, forest: Forest) -> DataFrame:
        """Return each row's bootstrap membership and predictions for a forest trained on this data.

        ``drawn_by`` lists a tree once for each time it sampled the row. ``probability`` is the mean
        over all trees, ``in_bag_probability`` over those that sampled the row and
        ``oob_probability`` over the ``oob_trees`` that did not. A mean over zero trees is null.
        """
        trees = forest.trees
        bootstrap = Bootstrap(self.sizes, self.draws, trees, self.seed)

        def score_batch(
            batch: pa.RecordBatch, bins: np.ndarray, traversals: Traversals
        ) -> list[pa.RecordBatch]:
            row_numbers = batch["number"].to_numpy() - 1
            order = np.argsort(row_numbers)
            in_bag = np.zeros((trees, len(bins)), bool)
            tree_lists = []
            for chunk in np.array_split(order, math.ceil(len(order) / _ROWS_AT_ONCE)):
                rows, tree_ids = bootstrap.draws_of(row_numbers[chunk])
                in_bag[tree_ids, chunk[rows]] = True
                offsets = np.cumsum(
                    [0, *np.bincount(rows, minlength=len(chunk))], dtype=np.int32
                )
                sorted_tree_ids = (np.sort(rows * trees + tree_ids) % trees).astype(
                    np.int32
                )
                tree_lists.append(pa.ListArray.from_arrays(offsets, sorted_tree_ids))
            total, in_bag_sum, oob_sum = np.zeros((3, len(bins)))
            for is_sampled, prediction in zip(
                in_bag, predict_per_tree(bins, traversals), strict=True
            ):
                total += prediction
                in_bag_sum += prediction * is_sampled
                oob_sum += prediction * ~is_sampled
            oob_trees = trees - in_bag.sum(axis=0, dtype=np.int32)
            columns = {
                "employee_id": batch["employee_id"],
                "label": batch["label"],
                "drawn_by": pa.concat_arrays(tree_lists).take(np.argsort(order)),
                "oob_trees": oob_trees,
                "probability": total / trees,
                "in_bag_probability": _mean(in_bag_sum, trees - oob_trees),
                "oob_probability": _mean(oob_sum, oob_trees),
            }
            return [pa.record_batch(columns)]

        return forest.walked(
            self._rows,
            score_batch,
            "employee_id bigint, label int, drawn_by array<int>, oob_trees int, "
            "probability double, in_bag_probability double, oob_probability double",
            along="number",
        )

    def _finished(
        self,
        top_nodes: np.ndarray,
        trees: int,
        leaf_ids: np.ndarray,
        weights: np.ndarray,
        depth: int,
    ) -> Forest:
        """Complete the forest by training subtrees at ``leaf_ids``, batched to cap shuffle size."""
        if not len(leaf_ids):
            return Forest(top_nodes, trees, self.edges)
        leaf_ids = leaf_ids[
            np.argsort(tree_indices(top_nodes, trees)[leaf_ids], kind="stable")
        ]
        cum_sizes = _sample_sizes(top_nodes[leaf_ids], weights).cumsum()
        num_batches = math.ceil(
            cum_sizes[-1] / DRAWS_PER_CORE / _get_default_parallelism(self._rows)
        )
        starts = np.unique(
            np.searchsorted(
                cum_sizes, np.arange(num_batches) * cum_sizes[-1] / num_batches
            )
        )
        batch_dfs = []
        for start, stop in pairwise([*starts.tolist(), len(leaf_ids)]):
            with lock_if_large("gathering", num_batches > 1):
                batch_df = self._one_pass(
                    top_nodes, leaf_ids[start:stop], True, weights, depth
                )
            batch_dfs.append(batch_df.withColumn("place", col("place") + start))
        branches = reduce(DataFrame.union, batch_dfs)
        num_nodes = (
            len(top_nodes) - len(leaf_ids) + branches.agg(F.sum("size")).first()[0]
        )
        if num_nodes * NODE.itemsize > LARGEST_FOREST_BYTES:
            return Forest(top_nodes, trees, self.edges, group_branches(branches))
        return Forest(_attach_branches(top_nodes, branches), trees, self.edges)

    def _one_pass(
        self,
        nodes: np.ndarray,
        leaf_ids: np.ndarray,
        train_locally: bool,
        weights: np.ndarray,
        depth: int,
    ) -> DataFrame:
        """Return a branch per given leaf: a full subtree if ``train_locally``, else one split."""
        trees = np.count_nonzero(nodes["depth"] == 0)
        num_features = len(self.edges)
        bootstrap = Bootstrap(self.sizes, self.draws, trees, self.seed)
        feature_subsets = sample_features(nodes[leaf_ids], num_features)
        leaf_trees = tree_indices(nodes, trees)[leaf_ids]
        is_binary = np.array([len(edges) < 2 for edges in self.edges] + [True])
        count_dtype = int_dtype_for(max(self.draws) + 1)

        def emit_node_payloads(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            leaf_positions = node_positions(leaf_ids, len(nodes))
            tree_mask = node_positions(leaf_trees, trees) >= 0
            routes = RoutingTable(nodes)
            counts = np.zeros((*feature_subsets.shape, BINS, 2), count_dtype)
            for batch, bins, rows, tree_ids, copies in _iter_bootstrap_batches(
                batches, bootstrap, tree_mask
            ):
                positions = leaf_positions.take(routes.leaves(bins, rows, tree_ids))
                selected = np.flatnonzero(positions >= 0)
                labels = batch["label"].to_numpy()
                rows = rows.take(selected)
                positions = positions.take(selected)
                copies = copies.take(selected)
                if train_locally:
                    packed_rows = _pack_rows(
                        np.column_stack([bins, labels.astype(np.int8)]), is_binary
                    )
                    yield _build_payload_batch(
                        *_group_by_node(positions, rows, copies, packed_rows)
                    )
                else:
                    histograms(
                        bins, labels, rows, positions, feature_subsets, copies, counts
                    )
            if counts.any():
                yield _build_payload_batch(np.arange(len(leaf_ids)), counts)

        def build_branch(payloads: pa.Table) -> pa.Table:
            position = payloads["place"].to_numpy()[:1]
            root = nodes[leaf_ids[position]]
            if train_locally:
                sample, copies = _unpack_rows(payloads["content"], is_binary)
                branch = grow_subtree(
                    root, sample[:, :-1], sample[:, -1].copy(), weights, depth, copies
                )
            else:
                counts = from_bytes(
                    payloads["content"],
                    count_dtype,
                    2 * feature_subsets.shape[1] * BINS,
                )
                branch = split(
                    root,
                    feature_subsets[position],
                    *filled(counts.sum(axis=0)),
                    weights,
                )
            keys = {
                "place": position,
                "tree": leaf_trees[position],
                "node": leaf_ids[position],
            }
            return pa.table(
                keys | {"size": [len(branch)], "content": [serialize_branch(branch)]}
            )

        # Training is expensive relative to its input size, so don't let Spark coalesce partitions.
        is_expensive = train_locally and sum(self.draws) > GATHERED_DRAWS
        num_partitions = _get_default_parallelism(self._rows) * (
            _TASKS_PER_CORE if is_expensive else 1
        )
        payloads_df = self._rows.mapInArrow(
            emit_node_payloads, "place int, content binary"
        )
        by_node = payloads_df.repartitionById(num_partitions, "place").groupBy("place")
        schema = "place int, tree bigint, node bigint, size bigint, content binary"
        return checkpoint_and_clean_shuffles(by_node.applyInArrow(build_branch, schema))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _sample_sizes(nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return nodes["stayers"] / weights[0] + nodes["leavers"] / weights[1]


def _attach_branches(nodes: np.ndarray, branches: DataFrame) -> np.ndarray:
    """Collect a small set of branches to the driver and attach them to ``nodes``."""
    columns = branches["node", "content"].toArrow().sort_by("node").to_pydict().values()
    subtrees = [
        ([node], rebase_subtree(deserialize_branch(content), nodes[node]))
        for node, content in zip(*columns)
    ]
    return attach_subtrees(nodes, subtrees)


def _pack_rows(matrix: np.ndarray, is_binary: np.ndarray) -> np.ndarray:
    """Compress rows by storing each 0/1 column as a bit instead of a byte."""
    packed_bits = np.packbits(matrix[:, is_binary], axis=1).view(np.int8)
    return np.ascontiguousarray(np.hstack([matrix[:, ~is_binary], packed_bits]))


def _unpack_rows(
    payloads: pa.ChunkedArray, is_binary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows packed by ``_pack_rows`` and return them with their bootstrap counts."""
    num_binary = np.count_nonzero(is_binary)
    num_non_binary = np.count_nonzero(~is_binary)
    [records] = from_bytes(
        payloads, _sampled_row_dtype(num_non_binary + math.ceil(num_binary / 8)), 1
    ).T
    rows = records["row"]
    column_order = np.argsort(np.argsort(is_binary, kind="stable"))
    matrix = np.hstack(
        [
            rows[:, :num_non_binary],
            np.unpackbits(rows[:, num_non_binary:], axis=1, count=num_binary),
        ]
    )
    return matrix.view(np.int8).take(column_order, axis=1), records["copies"]


def _sampled_row_dtype(size: int) -> np.dtype:
    return np.dtype([("row", np.uint8, (size,)), ("copies", np.int32)])


def _compute_bin_edges(vectors: DataFrame, size: int, seed: int) -> list[list[float]]:
    """Compute quantile bin edges as midpoints between sampled values.

    Low-cardinality features get an edge between every pair of adjacent values.
    """
    sample_df = vectors.filter(
        uniform(col("employee_id"), seed, "edges") < EDGE_SAMPLE / size
    )
    edges = []
    for column in from_lists(
        sample_df.select("features").toArrow()[0].combine_chunks()
    ).T:
        values, counts = np.unique(column[np.isfinite(column)], return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > BINS:
            quantiles = np.searchsorted(
                counts.cumsum(), np.arange(1, BINS) * counts.sum() / BINS
            )
            midpoints = midpoints[np.unique(quantiles.clip(max=len(midpoints) - 1))]
        edges.append(midpoints.tolist())
    return edges


def _iter_bootstrap_batches(
    batches: Iterable[pa.RecordBatch], bootstrap: Bootstrap, tree_mask: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (batch, bins, row indices, tree ids, bootstrap counts) for the selected trees."""
    selected_trees = np.flatnonzero(tree_mask)
    for input_batch in batches:
        for start in range(0, len(input_batch), _ROWS_AT_ONCE):
            batch = input_batch.slice(start, _ROWS_AT_ONCE).sort_by("number")
            bins = from_bytes(batch["bins"], np.int8, len(batch["bins"][0].as_py()))
            copies = bootstrap.copies_of(batch["number"].to_numpy() - 1, selected_trees)
            sampled = np.flatnonzero(copies > 0)
            tree_positions = sampled // len(bins)
            yield batch, bins, sampled - tree_positions * len(
                bins
            ), selected_trees.take(tree_positions), copies.take(sampled)


def _group_by_node(
    positions: np.ndarray, rows: np.ndarray, copies: np.ndarray, packed_rows: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the distinct node positions and each node's packed rows with bootstrap counts."""
    order = np.argsort(
        positions.astype(np.min_scalar_type(positions.max(initial=0))), kind="stable"
    )
    positions, records = positions.take(order), np.empty(
        len(positions), _sampled_row_dtype(packed_rows.shape[1])
    )
    records["row"] = packed_rows.view(np.uint8).take(rows.take(order), axis=0)
    records["copies"] = copies.take(order)
    starts = np.flatnonzero(np.diff(positions, prepend=-1))
    return positions[starts], [
        records[start:stop] for start, stop in pairwise([*starts, len(positions)])
    ]


def _build_payload_batch(
    positions: np.ndarray, payloads: Iterable[np.ndarray]
) -> pa.RecordBatch:
    as_bytes = pa.array([payload.tobytes() for payload in payloads], pa.binary())
    return pa.record_batch({"place": positions.astype(np.int32), "content": as_bytes})


def _mean(total: np.ndarray, count: np.ndarray) -> pa.Array:
    return pa.array(total / np.maximum(count, 1), mask=count == 0)
