"""Deterministic k-means that trains multiple models in shared passes over the data.

MLlib's result depends on the partitioning, it does not accept initial centres, and each restart or
value of k would rescan the points. Here, one pass over the cached points samples the next centre
for every initialization, or runs one iteration for every model that has not yet converged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import squared_distances
from perkline.clustering.points import (
    alias_as_axes,
    axis_names,
    distinct_points,
    batch_to_matrix,
    sum_over_batches,
)
from perkline.functions.numbers import nearest_centre, squared_distance
from perkline.runtime import materialize

N_STARTS = 10
SEED = 42
MAX_ITERATIONS = 300

# A fit has converged once the sum of squared centre shifts in one iteration is at most this value.
TOLERANCE = 1e-4

Centres = Sequence[Sequence[float]]

# Takes centres by model id and returns each model's per-cluster weight, cost and coordinate sums.
_ClusterStatsFn = Callable[[Mapping[int, np.ndarray]], list[np.ndarray]]


@dataclass(frozen=True)
class KMeansFit:
    """The input centres and resulting cluster statistics of a fit's final iteration."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def movement(self) -> float:
        """The sum of squared distances from each centre to the mean of its points."""
        return float(np.square(self.means - self.centres).sum())

    def cluster_rows(self) -> list[tuple]:
        """Return (id, *centre, size, total cost) per cluster, or an empty list if there are no points."""
        clusters = enumerate(zip(self.centres.tolist(), self.sizes, strict=True))
        rows = [
            (cluster_id, *centre, int(size), self.cost)
            for cluster_id, (centre, size) in clusters
        ]
        return rows if self.sizes.any() else []


def assign_clusters(
    df: DataFrame, coordinates: Sequence[str], centres: Centres
) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centre. Ties go to the lowest index."""
    return df.withColumn("cluster_id", F.expr(nearest_centre(coordinates, centres)))


def refit_centres(
    df: DataFrame,
    coordinates: Sequence[str],
    initial_centres: Centres,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Run Lloyd's algorithm from the given centres, preserving order. Empty clusters keep their centre."""
    inits = [_validate_centres(initial_centres, coordinates)]
    with _cached(df.selectExpr(*alias_as_axes(coordinates))) as points:
        [fit] = _run_lloyd(
            lambda models: [_compute_cluster_stats_sql(points, models[0])],
            inits,
            max_iterations,
        )
    return fit.means


def refit_without_folds(
    df: DataFrame,
    coordinates: Sequence[str],
    initial_centres: Centres,
    n_folds: int,
    max_iterations: int = MAX_ITERATIONS,
) -> list[np.ndarray]:
    """Refit as in ``refit_centres`` once per value of the ``fold`` column, holding that fold out."""
    inits = [_validate_centres(initial_centres, coordinates)] * n_folds
    with _cached(
        df.selectExpr(*alias_as_axes(coordinates), "1D AS weight", "fold")
    ) as points:
        stats_fn = _make_spark_stats_fn(points, len(coordinates), hold_out=True)
        return [fit.means for fit in _run_lloyd(stats_fn, inits, max_iterations)]


def fit_each_start(
    df: DataFrame,
    coordinates: Sequence[str],
    k: int,
    n_starts: int = N_STARTS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    key: str = "user_id",
) -> list[KMeansFit]:
    """Return one fit for each of ``n_starts`` random initializations."""
    return _fit_random_starts(
        distinct_points(df, coordinates, key), [k], n_starts, seed, max_iterations
    )


def fit_best_start(
    df: DataFrame,
    coordinates: Sequence[str],
    cluster_counts: Sequence[int],
    n_starts: int = N_STARTS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    key: str = "user_id",
) -> dict[int, KMeansFit]:
    """For each k, run ``n_starts`` random initializations to completion and return the best fit."""
    points = distinct_points(df, coordinates, key)
    return _select_best_fits(
        _fit_random_starts(points, cluster_counts, n_starts, seed, max_iterations)
    )


def _fit_random_starts(
    distinct_df: DataFrame,
    cluster_counts: Sequence[int],
    n_starts: int,
    seed: int,
    max_iterations: int,
) -> list[KMeansFit]:
    if n_starts < 1 or min(cluster_counts) < 1:
        raise ValueError("k-means needs at least one start and one cluster")
    dimensions = len(distinct_df.drop("point_id", "weight").columns)
    salts = [
        np.random.default_rng([seed, k, init_idx]).integers(
            2**64, size=k, dtype=np.uint64
        )
        for k in cluster_counts
        for init_idx in range(n_starts)
    ]
    with _cached(materialize(distinct_df)) as points:
        inits = _init_kmeans_plus_plus(points, dimensions, salts)
        return _run_lloyd(
            _make_spark_stats_fn(points, dimensions),
            inits,
            max_iterations,
            _sort_centres,
        )


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    """Sort centres lexicographically so that equivalent fits get the same cluster ids."""
    return centres[np.lexsort(centres.T[::-1])]


def _validate_centres(
    initial_centres: Centres, coordinates: Sequence[str]
) -> np.ndarray:
    centres = np.array(initial_centres, dtype=float)
    if centres.ndim != 2 or centres.shape[1] != len(coordinates):
        raise ValueError(
            f"each starting centre needs a value for {', '.join(coordinates)}"
        )
    return centres


@contextmanager
def _cached(points: DataFrame) -> Iterator[DataFrame]:
    try:
        yield points.persist()
    finally:
        points.unpersist()


def _run_lloyd(
    stats_fn: _ClusterStatsFn,
    inits: Sequence[np.ndarray],
    max_iterations: int,
    order_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm from each initialization until convergence or ``max_iterations``."""
    if max_iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    active, fits = dict(enumerate(map(order_fn, inits))), {}
    for _ in range(max_iterations):
        for (model_id, centres), stats in zip(
            active.items(), stats_fn(active), strict=True
        ):
            sizes = stats[:, :1]
            costs = stats[:, 1]
            sums = stats[:, 2:]
            means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
            fits[model_id] = KMeansFit(
                centres, means, sizes.ravel(), float(costs.sum())
            )
        active = {
            i: order_fn(fits[i].means) for i in active if fits[i].movement > TOLERANCE
        }
        if not active:
            break
    return list(fits.values())


def _select_best_fits(fits: Iterable[KMeansFit]) -> dict[int, KMeansFit]:
    """For each k, return the lowest-cost fit among those with the fewest empty clusters."""
    best_by_k = {}
    for fit in sorted(
        fits, key=lambda fit: (np.count_nonzero(fit.sizes == 0), fit.cost)
    ):
        best_by_k.setdefault(len(fit.centres), fit)
    return dict(sorted(best_by_k.items()))


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    sq_dists = squared_distances(centres, points)
    cluster_ids = sq_dists.argmin(axis=0)
    terms = [
        weights,
        weights * sq_dists.min(axis=0),
        *(weights * axis for axis in points.T),
    ]
    return np.column_stack(
        [np.bincount(cluster_ids, term, len(centres)) for term in terms]
    )


def _make_spark_stats_fn(
    points: DataFrame, dimensions: int, hold_out: bool = False
) -> _ClusterStatsFn:
    """Build a function that aggregates cluster statistics. With ``hold_out``, model i excludes fold i."""
    axes = axis_names(dimensions)
    n_partitions = points.rdd.getNumPartitions()

    def compute_stats(models: Mapping[int, np.ndarray]) -> list[np.ndarray]:
        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            coords = batch_to_matrix(batch, axes)
            weights = batch["weight"].to_numpy().astype(float)
            folds = batch["fold"].to_numpy() if hold_out else -1
            return np.vstack(
                [
                    _compute_cluster_stats(coords, weights * (folds != i), models[i])
                    for i in models
                ]
            )

        offsets = np.cumsum([len(centres) for centres in models.values()])
        stats = sum_over_batches(
            points, compute_batch_stats, (offsets[-1], dimensions + 2), n_partitions
        )
        return np.split(stats, offsets[:-1])

    return compute_stats


def _compute_cluster_stats_sql(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Compute one model's cluster statistics over unweighted points in SQL, avoiding Python workers."""
    axes = points.columns
    cost = f"array_min(array({', '.join(squared_distance(axes, centre) for centre in centres)}))"
    sums = [F.expr(f"sum({term})") for term in ("1", cost, *axes)]
    stats = np.zeros((len(centres), len(sums)))
    for cluster_id, *values in (
        points.groupBy(F.expr(nearest_centre(axes, centres))).agg(*sums).collect()
    ):
        stats[cluster_id] = values
    return stats


def _init_kmeans_plus_plus(
    points: DataFrame, dimensions: int, salts: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Build k-means++ initializations (Arthur and Vassilvitskii, SODA 2007), with one centre per salt.

    If no point is left to sample, an initialization repeats its last centre, or the origin if it has none.
    """
    inits = [np.zeros((len(init_salts), dimensions)) for init_salts in salts]
    for step in range(max(map(len, salts))):
        pending = {
            i: (inits[i][:step], s[step]) for i, s in enumerate(salts) if step < len(s)
        }
        sampled = _sample_next_centres(points, dimensions, pending)
        for init_idx in pending:
            inits[init_idx][step] = sampled.get(init_idx, inits[init_idx][step - 1])
    return inits


def _sample_next_centres(
    points: DataFrame,
    dimensions: int,
    inits: Mapping[int, tuple[np.ndarray, np.uint64]],
) -> dict[int, list[float]]:
    """Sample one point per (centres, salt) pair, in proportion to weight times squared distance.

    Uses an exponential race: each point draws an exponential wait time at that rate, and the minimum
    is selected. Wait times derive from the point id and salt, so partitioning doesn't affect the result.
    """
    axes = axis_names(dimensions)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = batch_to_matrix(batch, axes)
            ids = batch["point_id"].to_numpy()
            samples = []
            for init_idx, (centres, salt) in inits.items():
                min_sq_dists = (
                    squared_distances(centres, coords).min(axis=0)
                    if len(centres)
                    else 1.0
                )
                rates = batch["weight"].to_numpy() * min_sq_dists
                if len(eligible_idx := np.flatnonzero(rates)):
                    wait_times = (
                        _sample_exponential(ids[eligible_idx], salt)
                        / rates[eligible_idx]
                    )
                    point = coords[eligible_idx[wait_times.argmin()]]
                    samples.append(
                        {"start": init_idx, "wait": wait_times.min(), "point": point}
                    )
            if samples:
                yield pa.RecordBatch.from_pylist(samples)

    candidates = points.mapInArrow(
        sample_partition, "start bigint, wait double, point array<double>"
    )
    return dict(
        candidates.groupBy("start")
        .agg(F.expr("min(struct(wait, point)).point"))
        .collect()
    )


def _sample_exponential(ids: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return a deterministic standard exponential variate per id, using SplitMix64 mixing steps."""
    hashes = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return -np.log1p((hashes >> np.uint64(11)) / -(2.0**53))
