"""Candidate pruning for nearest-neighbour search between two sets of vectors within one task.

A single float32 matrix product serves both search directions. A pair is pruned only if it exceeds
the distance bound by more than the rounding error, so re-ranking the remaining candidates by true
distance gives exact results. Most pairs are pruned in groups, by their minimum squared distance.
"""

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]

_GROUPS = 32
_SCREENING_GROUP_SIZE = 8
_BATCH_ROWS = (256, 4096)
_MAX_CANDIDATES_PER_NEIGHBOUR = 16
_PADDING_DISTANCE = 1e30


def find_candidate_pairs(
    vectors: np.ndarray, sides: Pairs, count: int, both_ways: bool
) -> list[Pairs] | None:
    """Return candidate pairs that include the ``count`` nearest neighbours of each query vector.

    ``sides`` holds the query and target indices into ``vectors``. If ``both_ways`` is set, the
    pairs for the reverse direction are appended. Returns None if too few pairs can be pruned, for
    example when many distances are tied.
    """
    sizes = list(map(len, sides))
    if (
        count > _GROUPS // 2
        or min(sizes) < _GROUPS
        or not np.isfinite(span := np.ptp(vectors))
    ):
        return None
    centre = np.median(vectors[sides[1][:: sizes[1] // _GROUPS]], axis=0)
    targets = _augment_vectors(
        vectors, sides[1], centre, span or 1.0, _GROUPS * _SCREENING_GROUP_SIZE
    )
    reverse_bounds = _DistanceBounds(targets, count)
    targets[:, :-2] *= -2
    targets[:, -2:] = targets[:, [-1, -2]]

    candidates = []
    budget = _MAX_CANDIDATES_PER_NEIGHBOUR * count * sum(sizes[: 1 + both_ways])
    buffer = np.empty(np.prod(_BATCH_ROWS), np.float32)
    for columns in _slices(sizes[0], _BATCH_ROWS[0]):
        queries = _augment_vectors(
            vectors, sides[0][columns], centre, span or 1.0, _GROUPS
        )
        forward_bounds = _DistanceBounds(queries, count)
        for rows in _slices(len(targets), _BATCH_ROWS[1]):
            sq_dists = buffer[: len(targets[rows]) * len(queries)].reshape(
                -1, len(queries)
            )
            np.matmul(targets[rows], queries.T, out=sq_dists)
            budget -= forward_bounds.meet_in_columns(sq_dists, rows.start)
            if both_ways:
                budget -= reverse_bounds.meet_in_rows(sq_dists, rows, columns.start)
            if budget < 0:
                return None
        candidates.append(forward_bounds.pairs(sides[0][columns], sides[1]))
    pairs = [tuple(map(np.concatenate, zip(*candidates, strict=True)))]
    return [*pairs, reverse_bounds.pairs(*sides[::-1])] if both_ways else pairs


class _DistanceBounds:
    """Upper bounds on the squared distance from each query to its ``count`` nearest neighbours.

    Targets are split into disjoint groups, so at least ``count`` targets lie within the
    ``count``-th smallest group minimum. Each ``meet_*`` call tightens the bounds using a batch of
    targets, records the candidates within the bounds and returns how many it recorded.
    """

    def __init__(self, augmented: np.ndarray, count: int):
        self._lengths = augmented[:, -2].copy()
        self._count = count
        self._limits = np.where(
            self._lengths < _PADDING_DISTANCE, np.float32(np.inf), -np.inf
        )
        self._least = np.full((len(augmented), _GROUPS), np.inf, np.float32)
        self._rounding = 8 * (augmented.shape[1] + 2) * np.finfo(np.float32).eps
        self._met: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def meet_in_columns(self, sq_dists: np.ndarray, target_offset: int) -> int:
        """Update the bounds and record candidates from ``sq_dists`` with one column per query."""
        grouped = sq_dists.reshape(_SCREENING_GROUP_SIZE, -1)
        minima = grouped.min(axis=0).reshape(-1, _GROUPS, sq_dists.shape[1])
        limits = self._narrowed(slice(None), minima.min(axis=0).T)
        unpruned = np.flatnonzero(minima <= limits)
        cells = (unpruned + np.arange(0, sq_dists.size, minima.size)[:, None]).ravel()
        cells = cells[
            (grouped.take(unpruned, axis=1) <= limits[unpruned % len(limits)]).ravel()
        ]
        targets, queries = np.divmod(cells, len(limits))
        self._met.append((queries, targets + target_offset, sq_dists.take(cells)))
        return len(cells)

    def meet_in_rows(
        self, sq_dists: np.ndarray, rows: slice, target_offset: int
    ) -> int:
        """Like ``meet_in_columns``, but ``sq_dists`` has one row per query in ``rows``."""
        unpruned = np.flatnonzero(sq_dists.min(axis=1) <= self._limits[rows])
        if not len(unpruned):
            return 0
        sq_dists = sq_dists.take(unpruned, axis=0)
        queries = (unpruned + rows.start).astype(np.int32)
        cells = np.flatnonzero(
            sq_dists <= self._narrowed(queries, _row_minima(sq_dists))[:, None]
        )
        row_indices, targets = np.divmod(cells.astype(np.int32), sq_dists.shape[1])
        self._met.append(
            (queries[row_indices], targets + target_offset, sq_dists.take(cells))
        )
        return len(cells)

    def pairs(self, side: np.ndarray, other_side: np.ndarray) -> Pairs:
        """Return the candidate pairs within the current bounds, as indices from the two sides."""
        queries, targets, sq_dists = map(np.concatenate, zip(*self._met, strict=True))
        within_bounds = sq_dists <= self._limits[queries]
        return side[queries[within_bounds]], other_side[targets[within_bounds]]

    def _narrowed(self, queries: slice | np.ndarray, minima: np.ndarray) -> np.ndarray:
        self._least[queries] = minima = np.minimum(self._least[queries], minima)
        bound = np.sort(minima)[:, self._count - 1]
        sq_norms = self._lengths[queries]
        tolerance = self._rounding * (np.abs(bound) + sq_norms) + 1 / _PADDING_DISTANCE
        self._limits[queries] = np.where(
            sq_norms < _PADDING_DISTANCE, bound + tolerance, -np.inf
        )
        return self._limits[queries]


def _augment_vectors(
    vectors: np.ndarray,
    side: np.ndarray,
    centre: np.ndarray,
    span: float,
    multiple: int,
) -> np.ndarray:
    """Centre and scale the selected vectors, then append the squared norm and a 1 to each.

    The row count is padded to a multiple of ``multiple`` with very distant sentinel rows.
    """
    augmented = np.zeros(
        (len(side) + -len(side) % multiple, vectors.shape[1] + 2), np.float32
    )
    augmented[:, -2:] = _PADDING_DISTANCE, 1
    unpadded = augmented[: len(side)]
    for rows in _slices(len(side), _BATCH_ROWS[0]):
        scaled = (vectors[side[rows]] - centre) / span
        unpadded[rows, :-2], unpadded[rows, -2] = scaled, np.einsum(
            "ij,ij->i", scaled, scaled
        )
    return augmented


def _row_minima(sq_dists: np.ndarray) -> np.ndarray:
    """Return the minimum of each group for every row.

    Repeatedly taking the element-wise minimum of the two halves is several times faster than
    reducing over short groups.
    """
    while sq_dists.shape[1] % (2 * _GROUPS) == 0:
        half = sq_dists.shape[1] // 2
        sq_dists = np.minimum(sq_dists[:, :half], sq_dists[:, half:])
    return sq_dists.reshape(len(sq_dists), -1, _GROUPS).min(axis=1)


def _slices(size: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, size, step)]
