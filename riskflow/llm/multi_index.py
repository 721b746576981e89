"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The inverted multi-index", 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

K_MEANS_ITERATIONS = 12
DISTANCE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. A cell is a pair of centroids with id ``first * size + second``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        return cls(
            tuple(
                _fit_k_means(subvectors, min(size, len(sample)))
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def size(self) -> int:
        return len(self.codebooks[0])

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest cells in distance order, starting with its home cell."""
        return np.concatenate(
            [
                self._traverse(vectors[block], num_probes)
                for block in blocks(len(vectors), self.size)
            ]
        )

    def steps_to(self, vector: np.ndarray, cells: np.ndarray) -> list[int]:
        """Return an upper bound on the number of probes needed to reach each of ``cells`` from ``vector``."""
        first_dists, second_dists = (
            distances[0] for distances in self._distances(vector[None])
        )
        sorted_second = np.sort(second_dists)
        cell_dists = first_dists[cells // self.size] + second_dists[cells % self.size]
        return [
            max(np.searchsorted(sorted_second, limit + 1e-12 - first_dists).sum(), 1)
            for limit in cell_dists
        ]

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _relative_distances(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]

    def _traverse(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over all input vectors.

        Both lists of centroids are sorted by distance. For each centroid in the first codebook, the frontier holds the
        distance to its nearest unvisited cell. Each step selects the nearest cell on the frontier.
        """
        distances = self._distances(vectors)
        rows, columns = (
            np.argsort(dists, axis=1, kind="stable")[:, :num_probes]
            for dists in distances
        )
        first_dists, second_dists = (
            np.take_along_axis(dists, order, 1)
            for dists, order in zip(distances, (rows, columns))
        )
        second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = first_dists + second_dists[:, :1]
        visit_counts = np.zeros(first_dists.shape, int)
        vector_idx, cells = np.arange(len(vectors)), []
        for _ in range(min(num_probes, self.size**2)):
            row = frontier.argmin(axis=1)
            cells.append(
                rows[vector_idx, row] * self.size
                + columns[vector_idx, visit_counts[vector_idx, row]]
            )
            visit_counts[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                first_dists[vector_idx, row]
                + second_dists[vector_idx, visit_counts[vector_idx, row]]
            )
        return np.column_stack(cells)


def blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Return row slices for batch processing a matrix that is too large to hold in memory."""
    batch_size = max(DISTANCE_BATCH_SIZE // max(num_columns, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect the ranking of centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(K_MEANS_ITERATIONS):
        assignments = [
            _relative_distances(points[block], centroids).argmin(axis=1)
            for block in blocks(len(points), num_clusters)
        ]
        sums = np.zeros_like(centroids)
        counts = np.bincount(np.concatenate(assignments), minlength=num_clusters)[
            :, None
        ]
        np.add.at(sums, np.concatenate(assignments), points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
