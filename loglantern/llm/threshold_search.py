"""Exact nearest-centroid search using the threshold algorithm (Fagin, Lotem and Naor, 2003)."""

import math

import numpy as np

_UNKNOWN_DISTANCE = np.iinfo(np.int64).max


def max_safe_component(dimensions: int) -> int:
    """Return the largest component magnitude for which squared distances fit in int64."""
    return math.isqrt((_UNKNOWN_DISTANCE - 1) // dimensions) // 2


class SortedCentroids:
    """Integer centroids with a sorted index for each dimension."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self._numbers = np.argsort(centroids.T, axis=1, kind="stable")
        self._values = np.take_along_axis(centroids.T, self._numbers, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid id, squared distance and count of centroids visited.

        Each dimension's sorted index is scanned outward from the vector's value, computing the
        exact distance to every centroid visited. In each dimension, an unvisited centroid is at
        least as far away as the scan frontier, so the search stops once the sum of squared frontier
        gaps exceeds the best distance. It continues on equality because ties go to the lowest id.
        """
        dimensions, num_centroids = self._values.shape
        dim_indices = np.arange(dimensions)
        best_ids = np.full(len(vectors), num_centroids)
        best_distances = np.full(len(vectors), _UNKNOWN_DISTANCE)
        visited = np.zeros((len(vectors), num_centroids), bool)
        active = np.arange(len(vectors))
        upper = np.column_stack(
            [self._values[dim].searchsorted(vectors[:, dim]) for dim in dim_indices]
        )
        for depth in range(num_centroids):
            queries = vectors[active]
            lower = upper - depth - 1
            upper_gap = self._values[dim_indices, upper % num_centroids] - queries
            lower_gap = queries - self._values[dim_indices, lower]
            use_upper = (upper < num_centroids) & (
                (lower < 0) | (upper_gap <= lower_gap)
            )
            unresolved = (
                np.square(np.where(use_upper, upper_gap, lower_gap)).sum(axis=1)
                <= best_distances[active]
            )
            unresolved &= ~visited[active].all(axis=1)
            frontier = np.where(use_upper, upper, lower)[unresolved]
            active = active[unresolved]
            upper = (upper + use_upper)[unresolved]
            if not len(active):
                break
            candidate_mask = np.zeros((len(active), num_centroids), bool)
            np.put_along_axis(
                candidate_mask, self._numbers[dim_indices, frontier], True, axis=1
            )
            closest_ids, distances = self._closest_of(
                vectors[active], candidate_mask & ~visited[active]
            )
            visited[active] |= candidate_mask
            wins_tiebreak = (distances == best_distances[active]) & (
                closest_ids < best_ids[active]
            )
            improved = (distances < best_distances[active]) | wins_tiebreak
            best_ids[active[improved]], best_distances[active[improved]] = (
                closest_ids[improved],
                distances[improved],
            )
        return best_ids, best_distances, visited.sum(axis=1)

    def _closest_of(
        self, vectors: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices, centroid_ids = np.nonzero(candidate_mask)
        deltas = vectors[row_indices] - self.centroids[centroid_ids]
        distances = np.full(candidate_mask.shape, _UNKNOWN_DISTANCE)
        distances[row_indices, centroid_ids] = np.einsum("ij,ij->i", deltas, deltas)
        return distances.argmin(axis=1), distances.min(axis=1)
