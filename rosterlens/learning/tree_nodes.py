"""Decision tree nodes stored in a flat array, and the NumPy operations that tasks run on it.

``bins`` holds each row as one byte per feature, less than ``BINS``. A row is routed to ``left``, or
to ``left + 1`` if its bin for the node's ``feature`` exceeds ``cut``. Leaves have ``left == 0``.
"""

import math
from collections.abc import Iterator

import numpy as np

BIN_BITS = 5
BINS = 1 << BIN_BITS

# Number of rows whose bins stay in the CPU cache across repeated reads.
_ROWS_IN_CACHE = 4096

# Above this average number of rows per node, a dense histogram is cheaper than sorting.
_MOST_ROWS_SORTED = 12

# ``key`` seeds a node's feature sampling, so the split is the same wherever the node is grown.
NODE = np.dtype(
    [
        ("feature", np.int16),
        ("cut", np.int8),
        ("depth", np.int8),
        ("left", np.int32),
        ("stayers", np.float64),
        ("leavers", np.float64),
        ("key", np.uint64),
    ]
)

# The constants of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def leaver_fractions(nodes: np.ndarray) -> np.ndarray:
    """Return the fraction of leavers in the tree's sample at each node."""
    return nodes["leavers"] / (nodes["stayers"] + nodes["leavers"])


def weighted_gini_impurity(stayers: np.ndarray, leavers: np.ndarray) -> np.ndarray:
    """Return half the Gini impurity times the node size, or 0 for an empty node."""
    return stayers * leavers / np.maximum(stayers + leavers, np.finfo(float).tiny)


def impurity_gains(nodes: np.ndarray, width: int) -> np.ndarray:
    """Return the total impurity decrease from the splits on each of the ``width`` features."""
    impurity = weighted_gini_impurity(nodes["stayers"], nodes["leavers"])
    internal = np.flatnonzero(nodes["left"])
    left = nodes["left"][internal]
    return np.bincount(
        nodes["feature"][internal],
        impurity[internal] - impurity[left] - impurity[left + 1],
        width,
    )


def tree_indices(nodes: np.ndarray, trees: int) -> np.ndarray:
    """Return the index of the tree that each node belongs to."""
    tree_ids = np.arange(len(nodes))
    level = np.arange(trees)
    while len(level := level[nodes["left"][level] > 0]):
        children = nodes["left"][level, None] + [0, 1]
        tree_ids[children] = tree_ids[level, None]
        level = children.ravel()
    return tree_ids


def traverse_to_leaves(
    nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Route ``rows`` from their current nodes to their leaves, updating ``node_ids`` in place.

    Yields, for each level, the rows that moved and their parent and child nodes.
    """
    feature, cut, left = (nodes[name] for name in ("feature", "cut", "left"))
    active = np.flatnonzero(left[node_ids])
    while len(active):
        active_rows = rows[active]
        parents = node_ids[active]
        goes_right = (
            bins.take(active_rows * bins.shape[1] + feature[parents]) > cut[parents]
        )
        node_ids[active] = children = np.add(left[parents], goes_right, dtype=np.intp)
        yield active_rows, parents, children
        active = active[left[children] > 0]


class RoutingTable:
    """Splits encoded for branchless routing: a node's jump plus a row's bin selects the next node.

    A bin above the cut carries into the right child's index. Leaves route to themselves, so rows
    that have reached a leaf need not be filtered out at every step.
    """

    def __init__(self, nodes: np.ndarray):
        left = nodes["left"].astype(np.intp)
        node_ids = np.arange(len(nodes))
        self.is_inner = left > 0
        self._features = nodes["feature"].astype(np.intp)
        self._jumps = np.where(
            self.is_inner, (left + 1) * BINS - 1 - nodes["cut"], node_ids * BINS
        )

    def step(
        self, bins: np.ndarray, row_offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Return the next node for rows at ``node_ids`` whose bins start at ``row_offsets``."""
        flat_indices = self._features.take(node_ids)
        next_nodes = self._jumps.take(node_ids)
        flat_indices += row_offsets
        next_nodes += bins.take(flat_indices, mode="clip")
        next_nodes >>= BIN_BITS
        return next_nodes

    def leaves(
        self, bins: np.ndarray, rows: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of the ``rows`` reaches from its root."""
        node_ids = roots.copy()
        active = np.flatnonzero(self.is_inner.take(roots))
        while len(active):
            for chunk in _cache_sized_slices(len(active)):
                indices = active[chunk]
                row_offsets = rows.take(indices) * bins.shape[1]
                current = node_ids.take(indices)
                while 2 * np.count_nonzero(self.is_inner.take(current)) > len(indices):
                    current = self.step(bins, row_offsets, current)
                node_ids[indices] = current
            active = active[self.is_inner.take(node_ids.take(active))]
        return node_ids


def can_split(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the nodes that contain both classes and are shallower than ``depth``."""
    return (nodes["stayers"] > 0) & (nodes["leavers"] > 0) & (nodes["depth"] < depth)


def sample_features(nodes: np.ndarray, width: int) -> np.ndarray:
    """Sample ``ceil(sqrt(width))`` of the ``width`` features as split candidates for each node."""
    draws = _draws(nodes["key"], 2 + width)[:, 2:].copy()
    node_ids = np.arange(len(nodes))
    candidates = np.empty((len(nodes), math.ceil(math.sqrt(width))), np.intp)
    # Selecting the few smallest draws is several times faster than a full sort.
    for column in candidates.T:
        column[:] = draws.argmin(axis=1)
        draws[node_ids, column] = np.iinfo(np.uint64).max
    return candidates


def histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    candidates: np.ndarray,
    sample_counts: np.ndarray | int = 1,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Count ``rows`` by node, candidate feature, bin and label; ``node_ids`` gives their nodes.

    Each row is weighted by ``sample_counts``. The result accumulates into ``counts``, if given.
    """
    counts = (
        np.zeros((*candidates.shape, BINS, 2), np.int32) if counts is None else counts
    )
    sample_counts = np.full(len(rows), sample_counts, counts.dtype)
    num_candidates = candidates.shape[1]
    for chunk, cells in _iter_histogram_cells(bins, labels, rows, node_ids, candidates):
        np.add.at(
            counts.reshape(-1),
            cells.ravel().astype(np.intp),
            sample_counts[chunk].repeat(num_candidates),
        )
    return counts


def filled(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices and counts of the non-empty cells from ``histograms``."""
    cells = np.flatnonzero(counts > 0)
    return cells, counts.take(cells)


def split(
    nodes: np.ndarray,
    candidates: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Split the nodes whose ``filled`` cells allow a gain. Return the nodes, then their children."""
    bin_ids = cells >> 1
    bin_ends = np.flatnonzero(np.append(bin_ids[1:] != bin_ids[:-1], True))
    bin_ids = bin_ids[bin_ends]
    cum_leavers = (counts * (cells & 1)).cumsum()[bin_ends]
    cum_counts = counts.cumsum()[bin_ends] - cum_leavers, cum_leavers
    candidate_ids = bin_ids // BINS
    candidate_ends = np.flatnonzero(
        np.append(candidate_ids[1:] != candidate_ids[:-1], True)
    )
    run_lengths = np.diff(candidate_ends, prepend=-1)
    left_counts, right_counts = np.empty((2, 2, len(bin_ids)))
    for label, cumsum in enumerate(cum_counts):
        left_counts[label] = (
            cumsum - np.append(0, cumsum[candidate_ends[:-1]]).repeat(run_lengths)
        ) * weights[label]
        right_counts[label] = (
            cumsum[candidate_ends].repeat(run_lengths) - cumsum
        ) * weights[label]
    impurity = weighted_gini_impurity(*left_counts) + weighted_gini_impurity(
        *right_counts
    )

    bins_per_node = run_lengths.reshape(candidates.shape).sum(axis=1)
    node_starts = bins_per_node.cumsum() - bins_per_node
    min_impurity = np.minimum.reduceat(impurity, node_starts)
    to_split = np.flatnonzero(
        min_impurity < impurity[node_starts + bins_per_node - 1] * (1 - 1e-12)
    )
    minima = np.flatnonzero(impurity == min_impurity.repeat(bins_per_node))
    best = minima[np.searchsorted(minima, node_starts[to_split])]

    parents = nodes.copy()
    children = np.zeros((len(to_split), 2), NODE)
    parents["feature"][to_split] = candidates.take(candidate_ids[best])
    parents["cut"][to_split] = bin_ids[best] % BINS
    parents["left"][to_split] = len(nodes) + 2 * np.arange(len(to_split))
    children["stayers"], children["leavers"] = np.stack(
        [left_counts[:, best], right_counts[:, best]], axis=2
    )
    children["depth"] = nodes["depth"][to_split, None] + 1
    children["key"] = _draws(nodes["key"][to_split], 2)
    return np.concatenate([parents, children.ravel()])


def grow_subtree(
    root: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    depth: int,
    sample_counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Grow the full subtree of a splittable node from all the sampled rows that reach it.

    ``sample_counts`` gives the number of times each row occurs in the sample.
    """
    rows, node_ids, sample_counts = (
        np.arange(len(bins)),
        np.zeros(len(bins), int),
        np.full(len(bins), sample_counts),
    )
    nodes = np.zeros(2 * len(bins), NODE)
    frontier = np.zeros(1, int)
    num_nodes = 1
    nodes[:1], bins, buffer = root, bins.copy(), np.empty(bins.shape, bins.dtype)
    while len(frontier):
        candidates = sample_features(nodes[frontier], bins.shape[1])
        sparse_histogram = _count_nonempty_cells(
            bins, labels, rows, node_ids, candidates, sample_counts
        )
        level = split(nodes[frontier], candidates, *sparse_histogram, weights)
        parents = level[: len(frontier)]
        children = level[len(frontier) :]
        splittable = np.flatnonzero(can_split(children, depth))
        left = parents["left"].copy()
        next_nodes = RoutingTable(parents).step(bins, rows * bins.shape[1], node_ids)
        next_positions = node_positions(len(frontier) + splittable, len(level)).take(
            next_nodes
        )
        # Grouping by split side keeps each node's rows contiguous and its counts in the CPU cache.
        is_active, is_odd = next_positions >= 0, next_nodes & 1 == 1
        active = np.concatenate(
            [np.flatnonzero(is_active & side) for side in (is_odd, ~is_odd)]
        )
        bins, buffer = (
            bins.take(active, axis=0, out=buffer[: len(active)], mode="clip"),
            bins,
        )
        labels, node_ids, sample_counts = (
            column.take(active) for column in (labels, next_positions, sample_counts)
        )
        rows = rows[: len(active)]
        parents["left"][left > 0] += num_nodes - len(frontier)
        nodes[frontier], nodes[num_nodes : num_nodes + len(children)] = (
            parents,
            children,
        )
        frontier = num_nodes + splittable
        num_nodes = num_nodes + len(children)
    return nodes[:num_nodes]


def node_positions(selected: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's position in ``selected``, or -1 if it is absent."""
    positions = np.full(num_nodes, -1)
    positions[selected] = np.arange(len(selected))
    return positions


def int_dtype_for(bound: int) -> np.dtype:
    """Return int32 if it can hold every value below ``bound``, otherwise int64."""
    return np.promote_types(np.int32, np.min_scalar_type(-bound))


def attach_subtrees(
    nodes: np.ndarray, replacements: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Replace leaves with subtrees, given pairs of leaf indices and subtree nodes (roots first)."""
    parts, num_nodes = [nodes.copy()], len(nodes)
    for leaf_ids, subtrees in replacements:
        reindexed = subtrees.copy()
        reindexed["left"][reindexed["left"] > 0] += num_nodes - len(leaf_ids)
        parts[0][leaf_ids] = reindexed[: len(leaf_ids)]
        parts.append(reindexed[len(leaf_ids) :])
        num_nodes += len(parts[-1])
    return np.concatenate(parts)


def rebase_subtree(nodes: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Return a copy of the subtree with its depths and keys recomputed from ``root``."""
    nodes, level = nodes.copy(), np.zeros(1, int)
    nodes["depth"][0], nodes["key"][0] = root["depth"], root["key"]
    while len(level := level[nodes["left"][level] > 0]):
        children = nodes["left"][level, None] + [0, 1]
        nodes["depth"][children] = nodes["depth"][level, None] + 1
        nodes["key"][children] = _draws(nodes["key"][level], 2)
        level = children.ravel()
    return nodes


def _cache_sized_slices(rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_IN_CACHE) for start in range(0, rows, _ROWS_IN_CACHE)
    )


def _iter_histogram_cells(
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of rows with its ``histograms`` cell indices, one per candidate feature."""
    candidates, num_candidates = np.ascontiguousarray(candidates), candidates.shape[1]
    offsets = np.arange(
        candidates.size, dtype=int_dtype_for(candidates.size * 2 * BINS)
    ).reshape(-1, num_candidates)
    offsets = np.hstack([offsets * 2 * BINS + label for label in (0, 1)]).reshape(
        -1, num_candidates
    )
    for chunk in _cache_sized_slices(len(rows)):
        flat_indices = candidates.take(node_ids[chunk], axis=0)
        flat_indices += (
            (rows[chunk] * bins.shape[1])
            .repeat(num_candidates)
            .reshape(-1, num_candidates)
        )
        cells = offsets.take(2 * node_ids[chunk] + labels.take(rows[chunk]), axis=0)
        cells += 2 * bins.take(flat_indices, mode="clip")
        yield chunk, cells


def _count_nonempty_cells(
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    candidates: np.ndarray,
    sample_counts: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-empty cells and counts. Small nodes have sparse histograms, so they use a sort."""
    if len(rows) > _MOST_ROWS_SORTED * len(candidates):
        return filled(
            histograms(bins, labels, rows, node_ids, candidates, sample_counts)
        )
    count_bits = int(np.max(sample_counts)).bit_length()
    dtype = int_dtype_for(candidates.size * 2 * BINS << count_bits)
    keys = np.empty((len(rows), candidates.shape[1]), dtype)
    sample_counts = np.full(len(rows), sample_counts, dtype)
    for chunk, cells in _iter_histogram_cells(bins, labels, rows, node_ids, candidates):
        keys[chunk] = (
            cells.astype(dtype, copy=False) << count_bits | sample_counts[chunk, None]
        )
    keys = np.sort(keys, axis=None)
    cells = keys >> count_bits
    ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True))
    return cells[ends], np.diff(
        (keys & (1 << count_bits) - 1).cumsum()[ends], prepend=0
    )


def _draws(keys: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` SplitMix64 outputs for each seed in ``keys``."""
    state = keys[:, None] + np.arange(1, count + 1, dtype=np.uint64) * _INCREMENT
    for shift, multiplier in _MIXERS:
        state = (state ^ state >> shift) * multiplier
    return state ^ state >> 31
