"""Pivot-based partitioning and distance bounds for pruning nearest-neighbour searches.

Each vector is assigned to the Voronoi cell of its nearest pivot, which gives two lower bounds.
A point in another cell lies beyond the hyperplane bisecting the two pivots. By the triangle
inequality, two vectors are also at least as far apart as the difference between their distances
to any one pivot.
"""

import numpy as np

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

_REFINEMENT_ITERATIONS = 4

# Relative to the vector norms; well above the rounding error of distances from a matrix product.
_TOLERANCE = 1e-5


class Pivots:
    """Cell centroids, ordered so that cells with nearby indices tend to be spatially close."""

    def __init__(self, centroids: np.ndarray):
        self._origin = np.median(centroids, axis=0)
        self._centres = centroids - self._origin
        self._lengths = np.linalg.norm(self._centres, axis=1)

    @classmethod
    def fit(cls, sample: np.ndarray, max_pivots: int) -> "Pivots":
        """Fit up to ``max_pivots`` pivots with a few k-means iterations on a shuffled sample."""
        centroids = sample[:max_pivots]
        for _ in range(_REFINEMENT_ITERATIONS):
            _, cells, sizes = np.unique(
                cls(centroids).locate(sample)[0],
                return_inverse=True,
                return_counts=True,
            )
            centroids = np.zeros((len(sizes), sample.shape[1]))
            np.add.at(centroids, cells, sample / sizes[cells, None])
        return cls(_order_by_proximity(centroids))

    def __len__(self) -> int:
        return len(self._centres)

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and its distance to that cell's pivot."""
        pivot_dists = self._gaps(vectors - self._origin, slice(None))
        return pivot_dists.argmin(axis=1).astype(np.int32), pivot_dists.min(axis=1)

    def enclosing_radii(
        self, queries: np.ndarray, cell_radii: np.ndarray
    ) -> np.ndarray:
        """Return a search radius for each query that encloses at least one whole cell."""
        queries = queries - self._origin
        tolerance = _TOLERANCE * (
            np.linalg.norm(queries, axis=1, keepdims=True) + self._lengths + cell_radii
        )
        return (self._gaps(queries, slice(None)) + cell_radii + tolerance).min(axis=1)

    def rings(
        self,
        queries: np.ndarray,
        home_cells: np.ndarray,
        radii: np.ndarray,
        cells: slice = slice(None),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pivot distance of points within a query's radius.

        Both are query-by-cell matrices. The range is empty where the whole cell can be pruned.
        """
        queries = queries - self._origin
        radii = radii[:, None]
        pivot_dists = self._gaps(queries, cells)
        home_dists = np.linalg.norm(
            queries - self._centres[home_cells], axis=1, keepdims=True
        )
        tolerance = _TOLERANCE * (
            home_dists + self._lengths[home_cells, None] + self._lengths[cells] + radii
        )
        separation = self._gaps(self._centres, cells)[home_cells] + tolerance
        is_pruned = (pivot_dists - home_dists) * (
            pivot_dists + home_dists
        ) > 2 * separation * (radii + tolerance)
        half_width = np.where(is_pruned, -np.inf, radii + tolerance)
        return pivot_dists - half_width, pivot_dists + half_width

    def _gaps(self, centred: np.ndarray, cells: slice) -> np.ndarray:
        sq_dists = centred @ (-2 * self._centres[cells].T) + self._lengths[cells] ** 2
        sq_dists += np.einsum("ij,ij->i", centred, centred)[:, None]
        return np.sqrt(np.maximum(sq_dists, 0, out=sq_dists), out=sq_dists)


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by a greedy nearest-neighbour traversal, which keeps clusters contiguous."""
    order = [0]
    unvisited = np.arange(1, len(centroids))
    while len(unvisited):
        nearest = np.linalg.norm(
            centroids[unvisited] - centroids[order[-1]], axis=1
        ).argmin()
        order.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return centroids[order]
