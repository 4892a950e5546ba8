"""Approximate distance sums over large point sets without computing every pairwise distance.

The distances to a group of points vary smoothly once the query is further away than the group's width.
The group can then be replaced by a fixed grid of weighted *proxy points* at Chebyshev nodes (Wang,
Krasny and Tlupova, 2020). Each additional node per axis reduces the error by a factor of about four.
"""

from __future__ import annotations

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander

from perkline.clustering.geometry import BoundingBox, box_gaps, distances, build_kd_tree

# Distances are computed in square blocks of this size, which fit in the CPU cache.
BLOCK_SIZE = 256


def weighted_distance_sums(
    points: np.ndarray, others: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each point's weighted sum of distances to ``others``, for one or more columns of ``weights``."""
    sums = np.zeros((len(points), *weights.shape[1:]))
    for row in range(0, len(points), BLOCK_SIZE):
        for column in range(0, len(others), BLOCK_SIZE):
            block = distances(
                points[row : row + BLOCK_SIZE], others[column : column + BLOCK_SIZE]
            )
            sums[row : row + BLOCK_SIZE] += (
                block @ weights[column : column + BLOCK_SIZE]
            )
    return sums


class WeightedPointSet:
    """Weighted points, given as rows of coordinates followed by a weight.

    ``spread`` is the root mean square distance of the points from their ``mean``.
    """

    def __init__(self, points: np.ndarray, nodes_per_axis: int) -> None:
        self.size = np.rint(points[:, -1].sum())
        self.mean = points[:, -1] @ points[:, :-1] / self.size
        self.spread = np.sqrt(
            abs(points[:, -1] @ np.square(points[:, :-1] - self.mean)).sum() / self.size
        )
        self._weighted = points
        self._nodes = chebpts1(nodes_per_axis)
        self._grid_size = nodes_per_axis ** (points.shape[1] - 1)
        self._root = build_kd_tree(points[:, :-1], max(self._grid_size, BLOCK_SIZE))
        self._stand_ins: dict[BoundingBox, np.ndarray] = {}

    def seen_from(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return weighted points that approximate this set's distance sums for queries in the given box.

        Nearby points are returned unchanged, and distant groups are replaced by their proxy points.
        """
        parts, stack = [], [self._root]
        while stack:
            box = stack.pop()
            is_far = box_gaps(low, high, box.low, box.high) > (box.high - box.low).max()
            if is_far and len(box.members) > self._grid_size:
                if box not in self._stand_ins:
                    self._stand_ins[box] = self._interpolate(box)
                parts.append(self._stand_ins[box])
            elif box.halves:
                stack += box.halves
            else:
                parts.append(self._weighted[box.members])
        return np.vstack(parts)

    def distance_from(self, points: np.ndarray) -> np.ndarray:
        """Approximate each query point's distance sum to this set. The queries should be close together."""
        sources = self.seen_from(points.min(axis=0), points.max(axis=0))
        return weighted_distance_sums(points, sources[:, :-1], sources[:, -1])

    def _interpolate(self, box: BoundingBox) -> np.ndarray:
        """Distribute each member's weight over the box's Chebyshev grid by Lagrange interpolation."""
        members = self._weighted[box.members]
        degree = len(self._nodes) - 1
        centre = (box.low + box.high) / 2
        half_width = (box.high - box.low) / 2
        scaled = (
            (members[:, :-1] - centre) / np.where(half_width > 0, half_width, 1)
        ).clip(-1, 1)
        to_lagrange = np.linalg.inv(chebvander(self._nodes, degree))
        *leading_bases, last_basis = (
            chebvander(axis, degree) @ to_lagrange for axis in scaled.T
        )
        weights = members[:, -1:]
        for basis in leading_bases:
            weights = (weights[:, :, None] * basis[:, None, :]).reshape(
                len(members), -1
            )
        grid = np.meshgrid(
            *(centre[:, None] + half_width[:, None] * self._nodes), indexing="ij"
        )
        return np.column_stack(
            [*(axis.ravel() for axis in grid), (weights.T @ last_basis).ravel()]
        )
