"""A kd-tree that supports batched queries."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class Leaf:
    number: int
    rows: np.ndarray

    def homes(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple["Leaf", np.ndarray]]:
        yield self, indices

    def within(
        self, points: np.ndarray, indices: np.ndarray, *_: np.ndarray
    ) -> Iterator[tuple["Leaf", np.ndarray]]:
        yield self, indices


@dataclass(frozen=True)
class Split:
    """An internal node whose cell spans `low` to `high` along `axis` and is split at `cut`."""

    axis: int
    cut: float
    low: float
    high: float
    sides: tuple["Split | Leaf", "Split | Leaf"]

    def homes(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Yield each leaf whose cell contains any of `points[indices]`, with the indices of those points."""
        is_above = points[indices, self.axis] >= self.cut
        for child, in_child in zip(self.sides, (~is_above, is_above), strict=True):
            if in_child.any():
                yield from child.homes(points, indices[in_child])

    def within(
        self, points: np.ndarray, indices: np.ndarray, slack: np.ndarray
    ) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Yield each leaf within the search radius of any of `points[indices]`, with the indices of those points.

        `slack` is each point's squared radius minus its squared distance to this cell. At the root, it is the
        full squared radius.
        """
        values = points[indices, self.axis]
        extra_sq_dist = (values - self.cut) ** 2 - (
            values - values.clip(self.low, self.high)
        ) ** 2
        for child, is_far in zip(
            self.sides, (values > self.cut, values < self.cut), strict=True
        ):
            child_slack = slack - extra_sq_dist * is_far
            if (in_radius := child_slack >= 0).any():
                yield from child.within(
                    points, indices[in_radius], child_slack[in_radius]
                )


def build_tree(points: np.ndarray, leaf_size: int) -> Split | Leaf:
    """Build a kd-tree by splitting at the median of the highest-variance axis until no leaf exceeds `leaf_size`."""
    leaf_ids = count()

    def build(
        indices: np.ndarray, bounds: dict[int, tuple[float, float]]
    ) -> Split | Leaf:
        if len(indices) <= leaf_size:
            return Leaf(next(leaf_ids), indices)
        axis = int(points[indices].var(axis=0).argmax())
        mid = len(indices) // 2
        indices = indices[np.argpartition(points[indices, axis], mid)]
        median = float(points[indices[mid], axis])
        low, high = bounds.get(axis, (-np.inf, np.inf))
        children = build(indices[:mid], bounds | {axis: (low, median)}), build(
            indices[mid:], bounds | {axis: (median, high)}
        )
        return Split(axis, median, low, high, children)

    return build(np.arange(len(points)), {})
