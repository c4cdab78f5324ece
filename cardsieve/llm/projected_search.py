"""Approximate nearest neighbour search within one shard, using Gaussian random projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space
with a Tiny Index" (VLDB 2014). Gaussian projections are 2-stable, so a squared projected distance equals the
true squared distance times a chi-square variable. The search stops once its squared radius reaches the k-th
best squared distance times a high chi-square quantile, since a closer vector is then unlikely to remain.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardsieve.llm.kdtree import build_tree

_LEAF_ROWS = 256
_VERIFIED_VALUES = 1 << 17

# Each iteration grows the squared radius by at least this factor, and to at least this fraction of the stopping radius.
_GROWTH_FACTOR = 2.0
_MIN_SHARE = 1 / 64

_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the incomplete gamma function."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(400))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 2.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection.

    `matrix` has i.i.d. standard normal entries; `stretch` is the chi-square quantile used for early termination.
    """

    matrix: np.ndarray
    stretch: float

    def directions(self, vectors: pa.Array) -> np.ndarray:
        """Convert finite, non-zero vectors to L2-normalised rows, zero-padding short vectors."""
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), len(self.matrix)))
        rows[np.arange(len(self.matrix)) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def shadows(self, vectors: pa.Array) -> np.ndarray:
        return self.directions(vectors) @ self.matrix

    def stopping_radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared projected radius beyond which a vector is unlikely to reach each cosine similarity."""
        return self.stretch * (2 - 2 * np.clip(cosines, -1, 1)) + _ROUNDING_TOLERANCE


class Shard:
    """A kd-tree index over projected vectors. `verified` counts the exact cosine similarities computed so far."""

    def __init__(
        self, ids: np.ndarray, unit_vectors: np.ndarray, projection: Projection, k: int
    ):
        # Ties are broken by smallest id, so only the first k + 1 ids of identical vectors can ever be returned.
        _, groups = np.unique(
            unit_vectors.view(f"V{unit_vectors[0].nbytes}").ravel(), return_inverse=True
        )
        indexed_rows = _top_k_rows(groups, ids, np.zeros(len(ids)), k + 1)[0]
        self._ids = ids[indexed_rows]
        self._directions = unit_vectors[indexed_rows]
        self._projection, self._k = projection, k
        self._shadows = self._directions @ projection.matrix
        self._tree = build_tree(self._shadows, _LEAF_ROWS)
        self.verified = 0

    def search(
        self, ids: np.ndarray, unit_vectors: np.ndarray, min_cosines: np.ndarray
    ) -> list[np.ndarray]:
        """Return query row, neighbour id and cosine arrays for up to k neighbours per query, excluding its own id.

        `min_cosines` holds each query's lower bound: a similarity already reached by k neighbours elsewhere, or -inf.
        """
        projected = unit_vectors @ self._projection.matrix
        min_cosines = min_cosines.copy()
        top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        prev_radius = np.full(len(ids), -np.inf)
        radius = self._first_radius(projected)
        # Upper bound on the squared distance between any two projected unit vectors.
        max_radius = 4 * np.linalg.norm(self._projection.matrix, 2) ** 2 + 1
        active = np.arange(len(ids))
        while True:
            stop_radius = np.where(
                np.isinf(min_cosines),
                max_radius,
                self._projection.stopping_radius(min_cosines),
            )
            active = active[prev_radius[active] < stop_radius[active]]
            if not len(active):
                return top_k
            radius = np.minimum(
                np.maximum(radius, _MIN_SHARE * stop_radius * np.isfinite(min_cosines)),
                stop_radius,
            )
            results = [top_k]
            for leaf, probes in self._tree.within(projected, active, radius[active]):
                distances = _squared_distances(
                    projected[probes], self._shadows[leaf.rows]
                )
                probe, row = np.nonzero(
                    (distances > prev_radius[probes, None])
                    & (distances <= radius[probes, None])
                )
                queries, rows = probes[probe], leaf.rows[row]
                cosines = self._verify(unit_vectors, queries, rows)
                is_hit = (cosines >= min_cosines[queries]) & (
                    self._ids[rows] != ids[queries]
                )
                results.append(
                    self._best(
                        [queries[is_hit], self._ids[rows[is_hit]], cosines[is_hit]],
                        min_cosines,
                    )
                )
            top_k = self._best(
                [np.concatenate(column) for column in zip(*results, strict=True)],
                min_cosines,
            )
            prev_radius = radius
            radius = radius * _GROWTH_FACTOR

    def _first_radius(self, projected: np.ndarray) -> np.ndarray:
        """Return an initial squared radius per query that covers up to k + 1 points in the query's own leaf."""
        radius = np.empty(len(projected))
        for leaf, queries in self._tree.homes(projected, np.arange(len(projected))):
            distances = np.sort(
                _squared_distances(projected[queries], self._shadows[leaf.rows])
            )
            radius[queries] = distances[:, : self._k + 1][:, -1]
        return radius + _ROUNDING_TOLERANCE

    def _verify(
        self, unit_vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        self.verified += len(rows)
        cosines = np.empty(len(rows))
        batch_size = max(1, _VERIFIED_VALUES // unit_vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            cosines[batch] = np.einsum(
                "ij,ij->i", unit_vectors[queries[batch]], self._directions[rows[batch]]
            )
        return cosines.clip(-1, 1)

    def _best(
        self, hits: list[np.ndarray], min_cosines: np.ndarray
    ) -> list[np.ndarray]:
        """Return the top k `hits` per query, raising `min_cosines` in place to the k-th cosine where there is one."""
        top_rows, ranks = _top_k_rows(*hits, self._k)
        queries, ids, cosines = (column[top_rows] for column in hits)
        min_cosines[queries[ranks == self._k - 1]] = cosines[ranks == self._k - 1]
        return [queries, ids, cosines]


def _top_k_rows(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and ranks of the top k distinct ids per group, breaking ties by smallest id."""
    by_id = np.lexsort((-scores, ids, groups))
    is_first = np.ones(len(by_id), bool)
    is_first[1:] = (groups[by_id[1:]] != groups[by_id[:-1]]) | (
        ids[by_id[1:]] != ids[by_id[:-1]]
    )
    distinct = by_id[is_first]
    rows = distinct[np.lexsort((-scores[distinct], groups[distinct]))]
    ranks = np.arange(len(rows)) - np.searchsorted(groups[rows], groups[rows])
    return rows[ranks < k], ranks[ranks < k]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
