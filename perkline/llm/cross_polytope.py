"""Cross-polytope locality-sensitive hashing for angular distance (Andoni et al., NeurIPS 2015).

Each hash randomly rotates a vector and returns the nearest signed axis. The rotation is approximated
by three rounds of random sign flips, each followed by a fast Hadamard transform.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from perkline.llm.arrays import mix64

ROTATION_ROUNDS = 3

# Pad shorter vectors to this length, since sign flips give too few distinct rotations in low dimensions.
MIN_AXES = 32


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` independent hash tables and ``hashes`` hashes per bucket key.

    In each table, a vector has one primary bucket and probes the next most likely ones, for ``probes``
    buckets in total. More hashes give smaller buckets for larger datasets; more tables or probes improve recall.
    """

    tables: int = 16
    hashes: int = 4
    probes: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.tables, self.hashes, self.probes) < 1 or self.probes > MIN_AXES:
            raise ValueError(
                f"tables, hashes and probes must be positive, with at most {MIN_AXES} probes"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys for equal-dimension vectors, indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        n_vectors, n_dims = vectors.shape
        padded_dims = max(1 << (n_dims - 1).bit_length(), MIN_AXES)
        columns = np.pad(
            vectors.T.astype(np.float32), ((0, padded_dims - n_dims), (0, 0))
        )
        shape = (self.tables, self.hashes, ROTATION_ROUNDS, padded_dims, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        table_keys = []
        for table, rotations in enumerate(signs):
            keys = mix64(
                np.full((n_vectors, 1), n_dims * self.tables + table, np.uint64)
            )
            costs = np.zeros((n_vectors, 1), np.float32)
            for signs_by_round in rotations:
                keys, costs = self._extend(
                    keys, costs, rotate(columns, signs_by_round).T
                )
            table_keys.append(keys)
        return np.stack(table_keys, axis=1).view(np.int64)

    def _extend(
        self, keys: np.ndarray, costs: np.ndarray, rotated: np.ndarray
    ) -> list[np.ndarray]:
        """Append one hash to the keys, keeping the ``probes`` lowest-cost combinations.

        The cost of an axis is the squared difference between its coordinate's magnitude and the largest magnitude.
        """
        magnitudes = np.abs(rotated, order="C")
        nearest_axes = np.empty((len(keys), self.probes), int)
        for probe in range(self.probes):
            nearest_axes[:, probe] = magnitudes.argmax(axis=1)
            magnitudes[np.arange(len(keys)), nearest_axes[:, probe]] = -1
        values = np.take_along_axis(rotated, nearest_axes, axis=1)
        vertices = (2 * nearest_axes + (values < 0)).astype(np.uint64)
        axis_costs = np.square(np.abs(values[:, :1]) - np.abs(values))
        keys = mix64(keys[:, :, None] + vertices[:, None, :]).reshape(len(keys), -1)
        costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(len(keys), -1)
        best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return [
            np.take_along_axis(candidates, best_idx, axis=1)
            for candidates in (keys, costs)
        ]


def rotate(columns: np.ndarray, signs_by_round: np.ndarray) -> np.ndarray:
    """Flip signs and apply the orthonormal Hadamard transform to column vectors, once per round."""
    n_dims, n_vectors = columns.shape
    for signs in signs_by_round:
        columns = np.ascontiguousarray(columns * (signs * np.float32(n_dims**-0.5)))
        for level in range(n_dims.bit_length() - 1):
            halves = columns.reshape(-1, 2, n_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns
