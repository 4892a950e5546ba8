"""NumPy geometry helpers for in-memory points within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Scale box distances down by this factor so that rounding error never prunes a true neighbour.
_GAP_SAFETY_FACTOR = 1 - 1e-12


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, one row per point.

    Subtracting before squaring preserves precision for nearby points. Axes are accumulated one at a
    time, so memory use is twice the size of the result regardless of dimensionality.
    """
    first_axis, *other_axes = zip(
        np.ascontiguousarray(points.T), np.ascontiguousarray(others.T), strict=True
    )
    diffs = np.subtract.outer(*first_axis)
    total = np.square(diffs)
    for axis in other_axes:
        total += np.square(np.subtract.outer(*axis, out=diffs), out=diffs)
    return total


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances, one row per point."""
    squared = squared_distances(points, others)
    return np.sqrt(squared, out=squared)


def box_gaps(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return lower bounds on the distances between boxes. Pass a point as a box with equal corners."""
    gaps = np.maximum(np.maximum(lows - high, low - highs), 0)
    return np.sqrt(np.square(gaps).sum(axis=-1)) * _GAP_SAFETY_FACTOR


@dataclass(eq=False)
class BoundingBox:
    """A k-d tree node that bounds the points indexed by ``members``.

    An internal node has two children in ``halves``: points at or below ``cut`` on ``axis``, and those above.
    """

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    cut: float = 0.0
    halves: tuple[BoundingBox, ...] = ()

    def leaves(self) -> list[BoundingBox]:
        return [leaf for child in self.halves for leaf in child.leaves()] or [self]


def build_kd_tree(
    points: np.ndarray, leaf_size: int, members: np.ndarray | None = None
) -> BoundingBox:
    """Build a k-d tree, splitting on the widest axis until a leaf's points fit ``leaf_size`` or are identical."""
    members = np.arange(len(points)) if members is None else members
    box = _compute_bounding_box(points, members)
    if len(members) > leaf_size and (box.high > box.low).any():
        box.axis = int(np.argmax(box.high - box.low))
        axis_coordinates = points[members, box.axis]
        values, counts = np.unique(axis_coordinates, return_counts=True)
        box.cut = float(
            values[np.abs(counts.cumsum()[:-1] - len(members) / 2).argmin()]
        )
        is_left = axis_coordinates <= box.cut
        box.halves = tuple(
            build_kd_tree(points, leaf_size, members[mask])
            for mask in (is_left, ~is_left)
        )
    return box


def _compute_bounding_box(points: np.ndarray, members: np.ndarray) -> BoundingBox:
    member_points = points[members]
    return BoundingBox(members, member_points.min(axis=0), member_points.max(axis=0))


def get_box_bounds(boxes: list[BoundingBox]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper corners of ``boxes``, one row per box."""
    return np.array([box.low for box in boxes]), np.array([box.high for box in boxes])


class DisjointSets:
    """Union-find over the integers in ``range(size)``. Each set's root is its minimum member."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def find(self, items: np.ndarray) -> np.ndarray:
        parent = self._parent
        roots = parent[items]
        while not np.array_equal(ancestors := parent[roots], roots):
            parent[roots] = parent[ancestors]
            roots = parent[roots]
            parent[items] = roots
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
