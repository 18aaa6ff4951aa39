"""Balanced spatial partitioning with k-d trees."""

from collections import deque
from collections.abc import Sequence

import numpy as np

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# Pads the search radius well beyond any rounding error, so that no leaf is missed.
_TOLERANCE_FACTOR = 1 + 1e-9


class KdTree:
    """The splitting planes of one k-d tree per point set. Node ``i`` is the root of set ``i``.

    Leaves hold at most ``leaf_size`` points where ties allow, and no split creates a child with
    fewer than ``min_size``. The split axis is chosen randomly among those with the largest spread,
    so identical point sets can produce different trees.
    """

    def __init__(
        self,
        point_sets: Sequence[np.ndarray],
        leaf_size: int,
        min_size: int,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        nodes = []
        pending = deque((points, {}) for points in point_sets)
        while pending:
            points, bounds = pending.popleft()
            split = (
                _find_median_split(points, min_size, rng)
                if len(points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((-1, -1, 0.0, 0.0, 0.0))
                continue
            axis, threshold = split
            low, high = bounds.get(axis, (-np.inf, np.inf))
            nodes.append((axis, len(nodes) + len(pending) + 1, threshold, low, high))
            is_right = points[:, axis] > threshold
            pending.append((points[~is_right], {**bounds, axis: (low, threshold)}))
            pending.append((points[is_right], {**bounds, axis: (threshold, high)}))
        self.axis, self.left, self.cut, self.low, self.high = map(np.array, zip(*nodes))

    @property
    def has_cuts(self) -> bool:
        """Whether any point set was split."""
        return bool((self.axis >= 0).any())

    def leaves(self, points: np.ndarray, roots: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.full(len(points), roots, dtype=np.int32)
        while len(rows := np.flatnonzero(self.axis[nodes] >= 0)):
            parents = nodes[rows]
            nodes[rows] = self.left[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def touched(
        self, points: np.ndarray, radii: np.ndarray, roots: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) pairs where the leaf's bounding box intersects the search radius."""
        sq_radii = (radii * _TOLERANCE_FACTOR) ** 2
        rows = np.arange(len(points))
        nodes = np.full(len(points), roots)
        sq_dists = np.zeros(len(points))
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while len(rows):
            is_internal = self.axis[nodes] >= 0
            matched_rows.append(rows[~is_internal])
            matched_leaves.append(nodes[~is_internal])
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            sq_dists = sq_dists[is_internal]
            x = points[rows, self.axis[nodes]]
            threshold = self.cut[nodes]
            left = self.left[nodes]
            # For the far child, replace this axis's term in the squared distance to the box.
            axis_offset = x - np.clip(x, self.low[nodes], self.high[nodes])
            far_sq_dists = sq_dists - axis_offset**2 + (x - threshold) ** 2
            crosses_split = ~(far_sq_dists > sq_radii[rows])
            is_right = x > threshold
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([left + is_right, (left + ~is_right)[crosses_split]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[crosses_split]])
        return np.concatenate(matched_rows), np.concatenate(matched_leaves).astype(
            np.int32
        )


def _find_median_split(
    points: np.ndarray, min_size: int, rng: np.random.Generator
) -> tuple[int, float] | None:
    spread = points.std(axis=0) * rng.uniform(0.7, 1.0, points.shape[1])
    for axis in np.argsort(-spread).tolist():
        values = points[:, axis]
        median = np.partition(values, len(values) // 2)[len(values) // 2]
        thresholds = (median, np.nextafter(median, -np.inf))
        min_child_sizes = [
            min(n := np.count_nonzero(values > t), len(values) - n) for t in thresholds
        ]
        if max(min_child_sizes) >= min_size:
            return axis, thresholds[int(np.argmax(min_child_sizes))]
    return None
