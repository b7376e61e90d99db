"""Inverted multi-index (Babenko and Lempitsky, 2012), applied to blocks of unit vectors within a task.

Each half of a vector has its own codebook. A cell is a pair of codewords, so K codewords per half give a
grid of K * K cells. The squared distance to a cell is the sum of the squared distances to its two codewords.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> MultiIndex:
        """Train a k-means codebook for each half of the dimensions. `sample` must be in random order."""
        first, second = (
            _fit_kmeans(half, min(n_codewords, len(sample)))
            for half in np.array_split(sample, 2, axis=1)
        )
        return cls((first, second))

    def excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to each codeword minus that to the nearest codeword.

        Vectors are truncated or zero-padded to the training dimension, for indexing only.
        """
        n_dims = sum(codebook.shape[1] for codebook in self.codebooks)
        resized = np.pad(
            vectors[:, :n_dims], ((0, 0), (0, max(n_dims - vectors.shape[1], 0)))
        )
        distances = map(
            _relative_squared_distances,
            np.array_split(resized, 2, axis=1),
            self.codebooks,
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def margins(
        self,
        left_vectors: np.ndarray,
        right_vectors: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return, for each pair of row indices, the smallest margin at which either vector probes the other's cell."""
        (left_rows, right_rows), halves = pairs, list(
            zip(self.excess(left_vectors), self.excess(right_vectors))
        )
        left_to_right = sum(
            left[left_rows, right.argmin(axis=1)[right_rows]] for left, right in halves
        )
        right_to_left = sum(
            right[right_rows, left.argmin(axis=1)[left_rows]] for left, right in halves
        )
        return np.minimum(left_to_right, right_to_left)

    def traverse(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell ids for all cells with an excess distance of at most `margin`, nearest first.

        Implements the multi-sequence algorithm. With both codebooks sorted by distance, each codeword of the
        first keeps a cursor into the second, and the next cell is always the nearest one on that frontier.
        """
        halves = self.excess(vectors)
        orders = [np.argsort(half, axis=1, kind="stable") for half in halves]
        first, second = (
            np.take_along_axis(half, order, axis=1)
            for half, order in zip(halves, orders)
        )
        n_codewords = second.shape[1]
        second = np.pad(second, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(first.shape, np.int64)
        active = np.arange(len(vectors))
        rows = []
        cells = []
        while len(active):
            frontier_size = len(rows) + 1
            frontier = (
                first[active, :frontier_size]
                + second[active[:, None], cursors[active, :frontier_size]]
            )
            within_margin = frontier.min(axis=1) <= margin
            active = active[within_margin]
            nearest = frontier.argmin(axis=1)[within_margin]
            rows.append(active)
            cells.append(
                orders[0][active, nearest] * n_codewords
                + orders[1][active, cursors[active, nearest]]
            )
            cursors[active, nearest] += 1
        row_indices = np.concatenate(rows)
        cell_ids = np.concatenate(cells)
        order = np.argsort(row_indices, kind="stable")
        return row_indices[order], cell_ids[order]


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each codeword, minus the point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, iterations: int = 10
) -> np.ndarray:
    codebook = points[:n_clusters].copy()
    blocks = np.array_split(points, len(points) // BLOCK_ROWS + 1)
    for _ in range(iterations):
        nearest = np.concatenate(
            [
                _relative_squared_distances(block, codebook).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(codebook)
        sizes = np.bincount(nearest, minlength=n_clusters)
        np.add.at(sums, nearest, points)
        codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebook
