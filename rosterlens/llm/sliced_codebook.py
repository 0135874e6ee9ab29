"""Exact nearest-neighbour codebook search by slicing (Nene and Nayar, 1997), using bitmasks."""

import numpy as np

_MASK_BITS = 64
_NOT_FOUND = np.iinfo(np.int64).max


class SlicedCodebook:
    """Index of integer codebook entries, sorted along each axis with a prefix bitmask per position.

    Along one axis, the entries within a radius of a point form a contiguous range in sort order,
    which is the difference of two prefix masks. ANDing these across axes selects the entries in a
    hypercube around the point, which contains every entry within the radius. Distances are
    computed only for those candidates.
    """

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0).T
        self._coordinates = np.sort(entries, axis=0).T.copy()
        indices = np.arange(len(entries))
        entry_masks = np.zeros((len(entries), -(-len(entries) // _MASK_BITS)), "<u8")
        entry_masks[indices, indices // _MASK_BITS] = 1 << (
            indices % _MASK_BITS
        ).astype(np.uint64)
        cumulative_masks = np.bitwise_or.accumulate(entry_masks[order], axis=1)
        self._prefix_masks = np.pad(cumulative_masks, [(0, 0), (1, 0), (0, 0)])
        self._first_radius = _median_nearest_distance(entries)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance. Ties go to the lowest index.

        If the best candidate is within the radius, it is the nearest neighbour. If it is inside the
        hypercube but outside the radius, its distance becomes the new radius. If the hypercube is
        empty, the radius doubles.
        """
        best_idx = np.zeros(len(points), np.int64)
        sq_dists = np.full(len(points), _NOT_FOUND)
        visited = np.zeros((len(points), self._prefix_masks.shape[2]), "<u8")
        pending = np.arange(len(points))
        radii = np.full(len(points), self._first_radius)
        while len(pending):
            candidates = self.in_cubes(points[pending], radii) & ~visited[pending]
            visited[pending] |= candidates
            rows, entry_idx = np.nonzero(
                np.unpackbits(candidates.view(np.uint8), axis=1, bitorder="little")
            )
            self._improve(points, pending[rows], entry_idx, best_idx, sq_dists)
            is_empty = sq_dists[pending] == _NOT_FOUND
            next_radii = np.where(is_empty, 2 * radii, _radius_of(sq_dists[pending]))
            pending = pending[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return best_idx, sq_dists

    def in_cubes(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return, for each point, a bitmask of the entries within its radius along every axis."""
        cube_masks = np.tile(self._prefix_masks[0, -1], (len(points), 1))
        for coords, entry_coords, masks in zip(
            points.T, self._coordinates, self._prefix_masks
        ):
            starts = np.searchsorted(entry_coords, coords - radii, "left")
            stops = np.searchsorted(entry_coords, coords + radii, "right")
            cube_masks &= masks[stops] ^ masks[starts]
        return cube_masks

    def _improve(
        self,
        points: np.ndarray,
        point_idx: np.ndarray,
        entry_idx: np.ndarray,
        best_idx: np.ndarray,
        sq_dists: np.ndarray,
    ) -> None:
        """Evaluate candidate (point, entry) pairs and update ``best_idx`` and ``sq_dists`` in place."""
        pair_sq_dists = np.square(points[point_idx] - self.entries[entry_idx]).sum(
            axis=1
        )
        prev_sq_dists = sq_dists.copy()
        np.minimum.at(sq_dists, point_idx, pair_sq_dists)
        best_idx[sq_dists < prev_sq_dists] = len(self.entries)
        is_nearest = pair_sq_dists == sq_dists[point_idx]
        np.minimum.at(best_idx, point_idx[is_nearest], entry_idx[is_nearest])


def _median_nearest_distance(entries: np.ndarray) -> int:
    """Return the median nearest-neighbour distance between entries, with a minimum of 1."""
    sq_dists = np.sort(np.square(entries[:, None] - entries).sum(axis=2), axis=1)
    return max(1, int(np.median(_radius_of(sq_dists[:, :2].max(axis=1)))))


def _radius_of(sq_dists: np.ndarray) -> np.ndarray:
    """Convert squared distances to integer radii that bound the offset along any axis."""
    return np.ceil(np.sqrt(sq_dists)).astype(np.int64)
