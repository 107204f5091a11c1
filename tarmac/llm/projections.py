"""Collision-counting LSH over sorted one-dimensional projections (Huang et al., VLDB 2015).

Projected onto a Gaussian direction, the difference between unit vectors at distance d is normally
distributed with standard deviation d. This gives the probability that one falls in a window around
the other. The number of such collisions over many directions is binomial, so the collision
threshold can be derived from the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class CollisionCountingLSH:
    """Similarity threshold and candidate search for near-duplicate vectors.

    A pair with cosine similarity `min_cosine` is found with probability `recall`, and closer pairs
    with higher probability. The window radius is `window` times the distance at `min_cosine`.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    projections: int = 48
    window: float = 1.6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")

    def required_collisions(self) -> int:
        """Return the highest collision threshold with a miss rate of at most `(1 - recall) / 2`."""
        p_collision = math.erf(self.window / math.sqrt(2))
        trials = self.projections
        cdf = accumulate(
            math.comb(trials, count)
            * p_collision**count
            * (1 - p_collision) ** (trials - count)
            for count in range(trials)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def required_layouts(self, num_planes: int) -> int:
        """Return the number of layouts needed for a miss rate of at most `(1 - recall) / 2`.

        Each layout is an LSH table that partitions the space with `num_planes` random hyperplanes.
        """
        p_separated = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** num_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2, p_separated)) if num_planes else 1
        )

    def cells(self, unit_vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Return each vector's cell id in each layout, with one sign bit per hyperplane."""
        num_layouts = self.required_layouts(num_planes)
        signs = (
            unit_vectors
            @ self._directions(1, unit_vectors.shape[1], num_layouts * num_planes)
            > 0
        )
        return signs.reshape(len(unit_vectors), num_layouts, num_planes) @ (
            1 << np.arange(num_planes)
        )

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query index with the target indices that meet the collision threshold.

        Queries with no candidates are skipped.
        """
        directions = self._directions(0, queries.shape[1], self.projections).T
        radius = self.window * math.sqrt(2 - 2 * self.min_cosine)
        rank_dtype = np.min_scalar_type(len(targets))
        collisions = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        ranks = np.empty(len(targets), rank_dtype)
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(values)
            ranks[order] = np.arange(len(targets))
            starts = np.searchsorted(values[order], centres - radius, "left").astype(
                rank_dtype
            )
            stops = np.searchsorted(values[order], centres + radius, "right").astype(
                rank_dtype
            )
            # Unsigned ranks below the start wrap around, so one comparison checks both bounds.
            collisions += ranks - starts[:, None] < (stops - starts)[:, None]
        is_candidate = collisions >= self.required_collisions()
        for query in np.flatnonzero(is_candidate.any(axis=1)):
            yield query, np.flatnonzero(is_candidate[query])

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )
