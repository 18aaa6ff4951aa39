"""Distance computations between queries and points within a single Spark task."""

import numpy as np

from fourmill.operators.arrays import positions_by_value
from fourmill.operators.vectors.kdtree import KdTree
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

_LEAF_SIZE = 192
_QUERY_BATCH_SIZE = 2048

# K-d tree pruning is ineffective above this many dimensions, so use large matrix products instead.
MAX_PRUNABLE_WIDTH = 12
_WIDE_LEAF_SIZE = 2048

# Upper bound on the relative error of a squared distance computed by a matrix product.
DOT_PRODUCT_TOLERANCE = 1e-11


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances along the last axis, summing in order to match Spark SQL."""
    return np.sqrt(
        sum((a[..., axis] - b[..., axis]) ** 2 for axis in range(a.shape[-1]))
    )


def places(sorted_values: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each entry of a sorted array within its run of equal values."""
    return np.arange(1, len(sorted_values) + 1) - np.searchsorted(
        sorted_values, sorted_values
    )


class Block:
    """The points of one cell, indexed by a k-d tree so that a query only scans nearby leaves.

    If there are more than ``search_limit`` points, that limit is used as the leaf size and
    ``nearest`` is approximate: it only scans the leaf containing the query.
    """

    def __init__(
        self,
        points: np.ndarray,
        min_leaf_size: int = 1,
        search_limit: int | None = None,
    ):
        self.points = points
        self.exact = search_limit is None or len(points) <= search_limit
        default_leaf_size = (
            _LEAF_SIZE if points.shape[1] <= MAX_PRUNABLE_WIDTH else _WIDE_LEAF_SIZE
        )
        leaf_size = default_leaf_size if self.exact else search_limit
        self.tree = KdTree([points], max(leaf_size, 2 * min_leaf_size), min_leaf_size)
        self.members = dict(positions_by_value(self.tree.leaves(points)))

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Find each query's ``k`` nearest points within its radius.

        Returns query indices, point indices and distances, sorted by query, distance and point.
        """
        results = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, point_idx = self._shortlist(queries[batch], radii[batch], k)
            query_idx += start
            dists = distances(queries[query_idx], self.points[point_idx])
            order = np.lexsort((point_idx, dists, query_idx))
            query_idx = query_idx[order]
            point_idx = point_idx[order]
            dists = dists[order]
            mask = (places(query_idx) <= k) & ~(dists > radii[query_idx])
            results.append((query_idx[mask], point_idx[mask], dists[mask]))
        return [np.concatenate(column) for column in zip(*results)]

    def _shortlist(
        self, queries: np.ndarray, radii: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return a superset of the nearest pairs, using matrix products with an error margin."""
        top_k_bounds = np.repeat(radii[:, None] ** 2, k, axis=1)
        candidates = []

        def scan_leaf(query_idx: np.ndarray, leaf: int) -> None:
            point_idx = self.members[leaf]
            origin = self.points[point_idx[0]]
            a = queries[query_idx] - origin
            b = self.points[point_idx] - origin
            a_sq_norms = (a * a).sum(axis=1, keepdims=True)
            b_sq_norms = (b * b).sum(axis=1)
            margin = (a_sq_norms + b_sq_norms.max()) * DOT_PRODUCT_TOLERANCE
            upper_bounds = a @ (-2 * b.T) + b_sq_norms + (a_sq_norms + margin)
            top_k_bounds[query_idx] = np.partition(
                np.hstack([top_k_bounds[query_idx], upper_bounds]), k - 1
            )[:, :k]
            i, j = np.nonzero(
                ~(upper_bounds > top_k_bounds[query_idx, -1:] + 2 * margin)
            )
            candidates.append((query_idx[i], point_idx[j]))

        query_leaves = self.tree.leaves(queries)
        for leaf, query_idx in positions_by_value(query_leaves):
            scan_leaf(query_idx, leaf)
        if self.exact:
            query_idx, leaves = self.tree.touched(queries, np.sqrt(top_k_bounds[:, -1]))
            unvisited = np.flatnonzero(leaves != query_leaves[query_idx])
            for leaf, positions in positions_by_value(leaves[unvisited]):
                scan_leaf(query_idx[unvisited[positions]], leaf)
        return [np.concatenate(column) for column in zip(*candidates)]

    def tally(
        self,
        queries: np.ndarray,
        radius: float,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> list[np.ndarray]:
        """Sum the weights of the points within ``radius`` of each query, grouped by label.

        Returns query indices, labels and total weights.
        """
        results = [(np.empty(0, np.int64),) * 3]
        query_idx, leaves = self.tree.touched(queries, np.full(len(queries), radius))
        for leaf, positions in positions_by_value(leaves):
            point_idx = self.members[leaf]
            leaf_query_idx = query_idx[positions]
            a = queries[leaf_query_idx]
            b = self.points[point_idx]
            leaf_labels, label_codes = np.unique(labels[point_idx], return_inverse=True)
            label_weights = (
                np.eye(len(leaf_labels))[label_codes] * weights[point_idx, None]
            )
            # Per-point distances are only needed if the radius partly covers the leaf's bounding box.
            low, high = b.min(axis=0), b.max(axis=0)
            fully_inside = (
                distances(a, np.where(a - low > high - a, low, high)) <= radius
            )
            partly_inside = ~fully_inside & (
                distances(a, np.clip(a, low, high)) <= radius
            )
            totals = np.outer(fully_inside, label_weights.sum(axis=0))
            totals[partly_inside] = (
                distances(a[partly_inside, None], b[None]) <= radius
            ) @ label_weights
            i, j = np.nonzero(totals)
            results.append(
                (leaf_query_idx[i], leaf_labels[j], totals[i, j].astype(np.int64))
            )
        return [np.concatenate(column) for column in zip(*results)]
