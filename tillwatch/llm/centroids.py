"""The in-memory part of a vector index: balanced centroids and a proximity graph to search them."""

import math

import numpy as np


def balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Compute centroids of ``n_lists`` equal-sized clusters by recursively bisecting the sample."""
    if n_lists == 1:
        return sample.mean(axis=0, keepdims=True)
    n_left = n_lists // 2
    split_idx = len(sample) * n_left // n_lists
    direction = sample[0] - sample.mean(axis=0)
    for _ in range(8):
        left, right = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    child_centroids = balanced_centroids(left, n_left), balanced_centroids(
        right, n_lists - n_left
    )
    return np.vstack(child_centroids)


class CentroidGraph:
    """A k-NN graph over centroids of unit vectors, with ring edges to guarantee connectivity."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids
        # Mean squared distance from a unit vector to the centroid of its posting list.
        self.spread = max(1 - (centroids**2).sum(axis=1).mean(), 1e-6)
        n_centroids = len(centroids)
        ring_edges = (np.arange(n_centroids)[:, None] + [-1, 1]) % n_centroids
        self.links = np.hstack([self._nearest(centroids, degree + 1)[0], ring_edges])
        self.entries = np.arange(0, n_centroids, math.isqrt(n_centroids))

    def lists_for(
        self, points: np.ndarray, max_replicas: int, closure_ratio: float
    ) -> np.ndarray:
        """Assign each point to its nearest posting list, replicating boundary points to others.

        Returns list IDs, with -1 in unused slots. An additional list qualifies if its squared
        distance is at most ``closure_ratio`` times that of the nearest. It is pruned if it is so
        close to an already selected list that both would be probed together.
        """
        list_ids, distances = self._nearest(points, 2 * max_replicas)
        is_selected = distances <= closure_ratio * distances[:, :1]
        candidates = self.centroids[list_ids]
        for i in range(1, list_ids.shape[1]):
            centroid_distances = (
                (candidates[:, :i] - candidates[:, i, None]) ** 2
            ).sum(axis=2)
            # Subtract the nearest list's distance, since all centroids are far in high dimensions.
            is_redundant = is_selected[:, :i] & (
                centroid_distances <= (distances[:, i] - distances[:, 0])[:, None]
            )
            is_selected[:, i] &= ~is_redundant.any(axis=1) & (
                is_selected[:, :i].sum(axis=1) < max_replicas
            )
        return np.where(is_selected, list_ids, -1)

    def search(
        self, query: np.ndarray, beam_width: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return the visited lists, nearest first, with their distance ratios.

        Ratios are relative to the nearest list. A list's distance is the mean squared distance of
        its members to the query, which avoids near-zero denominators. Each step expands the
        ``beam_width`` nearest centroids found so far, plus all those within ``max_ratio``.
        """
        visited = np.empty(0, np.int64)
        distances = np.empty(0)
        expanded = np.empty(0, np.int64)
        candidates = self.entries
        while len(candidates):
            visited = np.concatenate([visited, candidates])
            distances = np.append(
                distances, ((self.centroids[candidates] - query) ** 2).sum(axis=1)
            )
            order = np.lexsort((visited, distances))
            visited = visited[order]
            distances = distances[order]
            ratios = (distances + self.spread) / (distances[0] + self.spread)
            n_nearest = max(beam_width, ratios.searchsorted(max_ratio, "right"))
            frontier = np.setdiff1d(visited[:n_nearest], expanded)
            expanded = np.concatenate([expanded, frontier])
            candidates = np.setdiff1d(self.links[frontier], visited)
        return visited, ratios

    def _nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``k`` nearest centroid IDs and squared distances, nearest first."""
        k = min(k, len(self.centroids))
        squared_norms = (self.centroids**2).sum(axis=1)
        list_ids, distances = [], []
        for block in np.array_split(
            points, len(points) * len(squared_norms) // 2**21 + 1
        ):
            nearest_ids = np.argpartition(
                squared_norms - 2 * block @ self.centroids.T, k - 1
            )[:, :k]
            exact_distances = ((self.centroids[nearest_ids] - block[:, None]) ** 2).sum(
                axis=2
            )
            order = np.lexsort((nearest_ids, exact_distances))
            list_ids.append(np.take_along_axis(nearest_ids, order, axis=1))
            distances.append(np.take_along_axis(exact_distances, order, axis=1))
        return np.vstack(list_ids), np.vstack(distances)
