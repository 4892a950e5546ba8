"""Estimate mean silhouette scores by scoring sampled rows (*probes*) exactly against all rows.

A single pass handles any number of label columns, clusters and dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import distances
from perkline.clustering.points import (
    alias_as_axes,
    axis_names,
    batch_to_matrix,
    seeded_uniform,
)
from perkline.functions.literals import double, identifier
from perkline.schemas import NOISE_CLUSTER_ID

ALLOWED_ERROR = 0.015

# Margin of error, in standard errors. About one estimate in 400 falls outside it.
STANDARD_ERRORS = 3

# Assumed score standard deviation for sizing the first sample. The sample grows if it proves higher.
_EXPECTED_STDDEV = 0.25

_DISTANCES_PER_CHUNK = 2**17


class Estimate(NamedTuple):
    """An unbiased estimate and its margin of error. The error is 0 if every row was sampled."""

    value: float
    error: float


def estimate_silhouettes(
    df: DataFrame,
    coordinates: Sequence[str],
    label_cols: Sequence[str] = ("cluster_id",),
    allowed_error: float = ALLOWED_ERROR,
    key: str = "user_id",
) -> dict[str, Estimate | None]:
    """Estimate the mean silhouette per label column; None if it has fewer than two non-noise clusters.

    The sample size depends on ``allowed_error`` rather than on the row count.
    """
    if allowed_error <= 0:
        raise ValueError(f"the allowed error must be positive, got {allowed_error}")
    label_exprs = [
        f"bigint({identifier(name)}) AS _label{i}" for i, name in enumerate(label_cols)
    ]
    points = df.selectExpr(
        *alias_as_axes(coordinates), *label_exprs, f"{seeded_uniform(key, 1)} AS draw"
    )
    fraction = (STANDARD_ERRORS * _EXPECTED_STDDEV / allowed_error) ** 2 / max(
        points.count(), 1
    )
    while True:
        estimates = dict.fromkeys(label_cols)
        for i, n_samples, mean, stddev in _score_samples(
            points, len(coordinates), fraction
        ).collect():
            error = (
                STANDARD_ERRORS * stddev * math.sqrt(max(1 - fraction, 0) / n_samples)
            )
            estimates[label_cols[i]] = Estimate(round(mean, 4), round(error, 4))
        max_error = max(
            (estimate.error for estimate in estimates.values() if estimate), default=0
        )
        if max_error <= allowed_error:
            return estimates
        fraction *= 1.2 * (max_error / allowed_error) ** 2


def _score_samples(points: DataFrame, dimensions: int, fraction: float) -> DataFrame:
    """Return the count, mean and standard deviation of the sampled scores per label column index."""
    axes = axis_names(dimensions)
    label_cols = points.columns[dimensions:-1]
    probes = points.filter(f"draw <= {double(fraction)}").toArrow()
    probe_coords = batch_to_matrix(probes, axes)
    probe_labels = batch_to_matrix(probes, label_cols)

    # Sorting by cluster, then by a random key, spreads large clusters across tasks and colocates small ones.
    schema = "labelling bigint, cluster bigint, size double, distance array<double>, is_own array<boolean>"
    score_expr = "ifnull(try_divide(to_other - to_own, greatest(to_own, to_other)), 0)"
    return (
        points.orderBy(*label_cols, "draw")
        .mapInArrow(
            lambda batches: sum_distances(
                batches, axes, label_cols, probe_coords, probe_labels
            ),
            schema,
        )
        .selectExpr(
            "labelling",
            "cluster",
            "size",
            "posexplode(arrays_zip(distance, is_own)) AS (probe, it)",
        )
        .groupBy("labelling", "probe", "cluster", "it.is_own")
        .agg(F.expr("sum(it.distance) AS distance"), F.expr("sum(size) AS size"))
        .groupBy("labelling", "probe")
        .agg(
            F.expr(
                "min(try_divide(distance, size - 1)) FILTER (WHERE is_own) AS to_own"
            ),
            F.expr("min(distance / size) FILTER (WHERE NOT is_own) AS to_other"),
            F.expr(f"count_if(cluster != {NOISE_CLUSTER_ID}) AS n_clusters"),
        )
        .filter("n_clusters > 1")
        .groupBy("labelling")
        .agg(
            F.expr("count(*)"),
            F.expr(f"avg({score_expr})"),
            F.expr(f"stddev_pop({score_expr})"),
        )
    )


def sum_distances(
    batches: Iterator[pa.RecordBatch],
    axes: list[str],
    label_cols: list[str],
    probe_coords: np.ndarray,
    probe_labels: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """For each cluster in a partition, yield its row count and sum of distances to each probe.

    To bound memory, fewer rows and clusters are buffered as the number of probes grows. A cluster
    may therefore be emitted as several partial sums, which the caller must aggregate.
    """
    sums = {}
    chunk_size = math.ceil(_DISTANCES_PER_CHUNK / (len(probe_coords) + 1))
    probe_coords = np.asfortranarray(probe_coords)

    def build_output_batch() -> pa.RecordBatch:
        (label_idx, cluster), totals = np.array(list(sums)).T, np.array(
            list(sums.values())
        )
        is_own = probe_labels.T[label_idx] == cluster[:, None]
        columns = [
            label_idx,
            cluster,
            totals[:, -1],
            list(totals[:, :-1]),
            list(is_own),
        ]
        return pa.record_batch(
            columns, ["labelling", "cluster", "size", "distance", "is_own"]
        )

    for batch in batches:
        points = batch_to_matrix(batch, axes)
        clusters = batch_to_matrix(batch, label_cols)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(batch), chunk_size)
        ):
            dists = distances(points[chunk], probe_coords)
            for label_idx, labels in enumerate(clusters[chunk].T):
                for cluster in np.unique(labels):
                    cluster_dists = dists[labels == cluster]
                    partial = np.append(cluster_dists.sum(axis=0), len(cluster_dists))
                    sums[label_idx, cluster] = (
                        sums.get((label_idx, cluster), 0) + partial
                    )
            if len(sums) > chunk_size * len(label_cols):
                yield build_output_batch()
                sums.clear()
    if sums:
        yield build_output_batch()
