"""Centroids of posting lists, and a neighbour graph over them that is searched in memory."""

from __future__ import annotations

import numpy as np


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8, balance: float = 0.5) -> np.ndarray:
    """``count`` centroids of ``sample`` by k-means, with a penalty for lists above their fair share."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), count, replace=False)].astype(np.float32)
    share = np.ones(count, dtype=np.float32)
    for _ in range(rounds):
        distance = _squared(sample, centroids)
        nearest = (distance + balance * distance.mean() * np.maximum(share - 1, 0)).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        share = 0.5 * share + 0.5 * (sizes * count / len(sample)).astype(np.float32)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1), 0)


class CentroidGraph:
    """Each centroid is linked to its nearest ones, in both directions; a few spread ones are entries."""

    def __init__(self, centroids: np.ndarray, links: int = 16, entries: int = 8):
        self.centroids = centroids.astype(np.float32)
        n = len(centroids)
        links = min(links, n - 1)
        near = np.empty((n, links), dtype=np.int64)
        for i in range(0, n, 1024):
            distance = _squared(self.centroids[i:i + 1024], self.centroids)
            distance[np.arange(len(distance)), np.arange(i, i + len(distance))] = np.inf
            near[i:i + 1024] = np.argsort(distance, axis=1)[:, :links]
        both = {(a, b) for a, row in enumerate(near.tolist()) for b in row}
        both |= {(b, a) for a, b in both}
        both |= {(a, (a + 1) % n) for a in range(n)}          # a ring keeps every centroid reachable
        pairs = np.array(sorted(both), dtype=np.int64).reshape(-1, 2)
        self.begin = np.searchsorted(pairs[:, 0], np.arange(n + 1))
        self.to = pairs[:, 1]
        self.entries = np.linspace(0, n - 1, min(entries, n)).astype(np.int64)

    def search(self, vectors: np.ndarray, ratio: float, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Distances to the centroids met (infinite for others), and which lie within ``ratio`` times
        the nearest one's distance or among the ``least`` nearest.

        The search starts at the entries and goes on from every centroid met within the ratio, for
        all vectors at once, until nothing new is near.
        """
        n, count = len(vectors), len(self.centroids)
        vectors = vectors.astype(np.float32)
        distance = np.full((n, count), np.inf, dtype=np.float32)
        distance[:, self.entries] = np.sqrt(_squared(vectors, self.centroids[self.entries]))
        done = np.zeros((n, count), dtype=bool)
        least = min(least, count) - 1
        while True:
            limit = np.maximum(distance.min(axis=1) * ratio, np.partition(distance, least, axis=1)[:, least])[:, None]
            row, at = np.nonzero((distance <= limit) & ~done & np.isfinite(distance))
            if not len(row):
                return distance, distance <= limit
            done[row, at] = True
            size = self.begin[at + 1] - self.begin[at]
            offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row, to = np.repeat(row, size), self.to[np.repeat(self.begin[at], size) + offset]
            new = np.unique(row[(fresh := np.isinf(distance[row, to]))] * count + to[fresh])
            row, to = np.divmod(new, count)
            for i in range(0, len(row), 1 << 16):
                part = slice(i, i + (1 << 16))
                gap = vectors[row[part]] - self.centroids[to[part]]
                distance[row[part], to[part]] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
