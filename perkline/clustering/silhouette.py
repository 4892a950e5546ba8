"""Euclidean silhouette score (Rousseeuw, 1987). MLlib only offers the squared Euclidean variant.

Scoring a row requires the sum of its distances to its own cluster and to the nearest other cluster.
Its mean distance to a cluster is bounded below by the distance to the centroid and above by the root
mean square distance. These bounds prune all but a few candidate clusters.

Points are spatially partitioned into regions. Each region sends a summary of its part of a cluster
to the regions that can't prune that cluster: nearby points are sent unchanged, and distant ones are
replaced by the proxy points of a ``WeightedPointSet``. Each region then scores its local points.
Point pairs are never materialized, and the total cost is O(n log n).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.crowds import BLOCK_SIZE, WeightedPointSet
from perkline.clustering.geometry import box_gaps, distances, build_kd_tree
from perkline.clustering.points import distinct_points, seeded_uniform
from perkline.clustering.regions import POINTS_PER_REGION, Bounds, Regions
from perkline.functions.literals import double, identifier
from perkline.operators.joins import summary_join, with_global_aggregates
from perkline.runtime import materialize
from perkline.schemas import NOISE_CLUSTER_ID

# Proxy points per axis. With 16, distance sums match the pairwise result up to floating-point rounding.
EXACT_NODES = 16
COARSE_NODES = 4

# In higher dimensions, an exact proxy grid is no smaller than the point groups it would replace.
MAX_EXACT_DIMENSIONS = 3

ALLOWED_ERROR = 0.01

# Inflate upper bounds by this factor so that rounding error never prunes the nearest cluster.
_RADIUS_SAFETY_FACTOR = 1 + 1e-6


def silhouette(
    df: DataFrame,
    feature_cols: Sequence[str],
    key: str = "user_id",
    region_capacity: int = POINTS_PER_REGION,
) -> DataFrame:
    """Compute ``n_users`` and ``cluster_silhouette`` per ``cluster_id``, plus ``overall_silhouette``.

    Noise is scored as its own cluster. Scores are null unless there are at least two non-noise clusters.
    """
    if len(feature_cols) > MAX_EXACT_DIMENSIONS:
        raise ValueError(
            f"use approx_silhouette for more than {MAX_EXACT_DIMENSIONS} dimensions"
        )
    points_df = distinct_points(df, feature_cols, key, apart_by=["cluster_id"])
    return _with_overall_silhouette(
        _score_clusters(points_df, len(feature_cols), EXACT_NODES, region_capacity)
    )


def approx_silhouette(
    df: DataFrame,
    feature_cols: Sequence[str],
    key: str = "user_id",
    allowed_error: float = ALLOWED_ERROR,
) -> DataFrame:
    """Estimate ``silhouette`` in any number of dimensions from a random sample of each cluster.

    The standard error of a cluster's score is at most about 0.5 / sqrt(sample size). Samples are sized
    to keep four standard errors within ``allowed_error``, so scoring cost doesn't grow with cluster size.
    """
    features_df = materialize(
        df.select(*map(identifier, [key, "cluster_id", *feature_cols]))
    )
    sizes_df = features_df.groupBy("cluster_id").agg(F.expr("count(*) AS n_users"))
    sample_filter = (
        f"{seeded_uniform(key, 1)} * n_users <= {double((2 / allowed_error) ** 2)}"
    )
    sample_df = summary_join(features_df, sizes_df, "cluster_id").where(sample_filter)
    points_df = distinct_points(sample_df, feature_cols, key, apart_by=["cluster_id"])
    scores_df = _score_clusters(
        points_df, len(feature_cols), COARSE_NODES, POINTS_PER_REGION
    )
    return _with_overall_silhouette(
        sizes_df.join(scores_df.drop("n_users"), "cluster_id")
    )


def score_local_points(
    region_pdf: pd.DataFrame, axes: list[str], nodes_per_axis: int
) -> pd.DataFrame:
    """Return the total weight and weighted score sum per cluster for a region's local (``resident``) points."""
    local_pdf = region_pdf[region_pdf["resident"]]
    if local_pdf.empty:
        return pd.DataFrame()
    cluster_ids, clusters = zip(
        *(
            (label, _build_point_set(group, axes, nodes_per_axis))
            for label, group in region_pdf.groupby("cluster_id")
        )
    )
    centroids = np.array([cluster.mean for cluster in clusters])
    spreads = np.array([cluster.spread for cluster in clusters])
    cluster_idx = np.searchsorted(cluster_ids, local_pdf["cluster_id"])
    points = local_pdf[axes].to_numpy()
    scores = np.zeros(len(local_pdf))
    for leaf in build_kd_tree(points, BLOCK_SIZE).leaves():
        radius = _two_smallest(
            _mean_distance_upper_bounds(leaf.low, leaf.high, centroids, spreads)
        )[1]
        candidates = np.union1d(
            np.flatnonzero(
                box_gaps(leaf.low, leaf.high, centroids, centroids) <= radius
            ),
            cluster_idx[leaf.members],
        )
        own_idx = np.searchsorted(candidates, cluster_idx[leaf.members])
        scores[leaf.members] = _score_points(
            points[leaf.members], own_idx, [clusters[i] for i in candidates]
        )
    scored_pdf = local_pdf.assign(score=scores * local_pdf["weight"])
    return scored_pdf.groupby("cluster_id", as_index=False)[["weight", "score"]].sum()


def _with_overall_silhouette(scores_df: DataFrame) -> DataFrame:
    agg_exprs = (
        f"count_if(cluster_id != {NOISE_CLUSTER_ID}) > 1 AS defined",
        "sum(score * n_users) / sum(n_users) AS overall",
    )
    return with_global_aggregates(materialize(scores_df), *agg_exprs).selectExpr(
        "cluster_id",
        "n_users",
        "if(defined, score, NULL) AS cluster_silhouette",
        "if(defined, overall, NULL) AS overall_silhouette",
    )


def _score_clusters(
    points_df: DataFrame, dimensions: int, nodes_per_axis: int, region_capacity: int
) -> DataFrame:
    """Compute ``n_users`` and the mean silhouette ``score`` for each cluster."""

    def compute_capacity(n_points: int) -> int:
        """Size regions so that the summaries received from all other regions don't exceed the region's own size."""
        return max(
            region_capacity,
            math.isqrt(
                n_points * nodes_per_axis ** min(dimensions, MAX_EXACT_DIMENSIONS)
            ),
        )

    regions = Regions.cut(points_df, dimensions, compute_capacity)
    axes = regions.axes
    region_bounds = regions.extents(regions.points)
    cluster_stats_df = regions.points.groupBy("cluster_id").agg(
        F.array(*(F.expr(f"sum({x} * weight) / sum(weight)") for x in axes)).alias(
            "mean"
        ),
        F.array(*map(F.min, axes)).alias("low"),
        F.array(*map(F.max, axes)).alias("high"),
    )
    search_radii = _compute_search_radii(cluster_stats_df, region_bounds)
    axes_schema = ", ".join(f"{axis} double" for axis in axes)
    summaries_df = regions.apply(
        summary_join(regions.points, cluster_stats_df, "cluster_id"),
        lambda pdf: _summarise_clusters_for_regions(
            pdf, axes, nodes_per_axis, region_bounds, search_radii
        ),
        f"{axes_schema}, weight double, cluster_id int, region int, resident boolean",
    )
    partial_scores_df = regions.apply(
        summaries_df,
        lambda pdf: score_local_points(pdf, axes, nodes_per_axis),
        "cluster_id int, weight double, score double",
    )
    return partial_scores_df.groupBy("cluster_id").agg(
        F.expr("bigint(sum(weight)) AS n_users"),
        F.expr("sum(score) / sum(weight) AS score"),
    )


def _compute_search_radii(
    cluster_stats_df: DataFrame, region_bounds: Bounds
) -> np.ndarray:
    """Return, per region, an upper bound on the mean distance from any of its points to the two nearest clusters."""

    def find_two_smallest_bounds(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        smallest = np.full((2, len(region_bounds[0])), np.inf)
        for cluster in (cluster for batch in batches for cluster in batch.itertuples()):
            # Upper bound on the spread, given the mean, min and max (Bhatia and Davis, 2000).
            max_spread = math.sqrt(
                np.abs(
                    (cluster.high - cluster.mean) * (cluster.mean - cluster.low)
                ).sum()
            )
            smallest = _two_smallest(
                np.vstack(
                    [
                        smallest,
                        _mean_distance_upper_bounds(
                            *region_bounds, cluster.mean, max_spread
                        ),
                    ]
                )
            )
        yield pd.DataFrame(
            {
                "region": np.tile(np.arange(smallest.shape[1]), 2),
                "bound": smallest.ravel(),
            }
        )

    upper_bounds_df = cluster_stats_df.mapInPandas(
        find_two_smallest_bounds, "region int, bound double"
    )
    ranked_df = upper_bounds_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY region ORDER BY bound) AS rank"
    )
    return ranked_df.where("rank = 2").toArrow().sort_by("region")["bound"].to_numpy()


def _summarise_clusters_for_regions(
    local_pdf: pd.DataFrame,
    axes: list[str],
    nodes_per_axis: int,
    region_bounds: Bounds,
    search_radii: np.ndarray,
) -> pd.DataFrame:
    """Summarise one region's clusters for each target ``region``. The source region gets its original points.

    Targets are chosen from global cluster statistics, so all parts of a cluster go to the same regions.
    """
    source_region, summaries, cluster_ids, target_regions = (
        local_pdf["region"].iloc[0],
        [],
        [],
        [],
    )
    for cluster_id, cluster_pdf in local_pdf.groupby("cluster_id"):
        point_set, (centroid, low, high) = (
            _build_point_set(cluster_pdf, axes, nodes_per_axis),
            cluster_pdf[["mean", "low", "high"]].iloc[0],
        )
        is_target = (box_gaps(centroid, centroid, *region_bounds) <= search_radii) | (
            box_gaps(low, high, *region_bounds) == 0
        )
        for region in np.flatnonzero(is_target & np.isfinite(region_bounds[0][:, 0])):
            summaries.append(
                point_set.seen_from(region_bounds[0][region], region_bounds[1][region])
            )
            cluster_ids.append(cluster_id)
            target_regions.append(region)
    cluster_ids, target_regions = (
        np.repeat(labels, list(map(len, summaries)))
        for labels in (cluster_ids, target_regions)
    )
    summary_pdf = pd.DataFrame(np.vstack(summaries), columns=[*axes, "weight"])
    return summary_pdf.assign(
        cluster_id=cluster_ids,
        region=target_regions,
        resident=target_regions == source_region,
    )


def _build_point_set(
    cluster_pdf: pd.DataFrame, axes: list[str], nodes_per_axis: int
) -> WeightedPointSet:
    return WeightedPointSet(
        cluster_pdf[[*axes, "weight"]].to_numpy(dtype=float), nodes_per_axis
    )


def _mean_distance_upper_bounds(
    low: np.ndarray,
    high: np.ndarray,
    centroids: np.ndarray,
    spreads: np.ndarray | float,
) -> np.ndarray:
    """Return upper bounds on the mean distance from any point in a bounding box to a cluster."""
    max_squared_distance = np.square(
        np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    ).sum(axis=-1)
    return np.sqrt(max_squared_distance + np.square(spreads)) * _RADIUS_SAFETY_FACTOR


def _two_smallest(values: np.ndarray) -> np.ndarray:
    """Return the two smallest values along axis 0, padding with infinity if there is only one."""
    return np.partition(
        np.concatenate([values, np.full_like(values[:1], np.inf)]), 1, axis=0
    )[:2]


def _score_points(
    points: np.ndarray, own_idx: np.ndarray, clusters: list[WeightedPointSet]
) -> np.ndarray:
    """Compute silhouette scores for a block of nearby points. ``own_idx`` indexes each point's cluster in ``clusters``."""
    is_own_cluster = np.arange(len(clusters)) == own_idx[:, None]
    lower_bounds = distances(points, np.array([cluster.mean for cluster in clusters]))
    upper_bounds = (
        np.hypot(lower_bounds, [cluster.spread for cluster in clusters])
        * _RADIUS_SAFETY_FACTOR
    )
    is_candidate = is_own_cluster | (
        lower_bounds
        <= np.where(is_own_cluster, np.inf, upper_bounds).min(axis=1, keepdims=True)
    )
    distance_sums = np.full(is_candidate.shape, np.inf)
    sizes = np.array([cluster.size for cluster in clusters])
    for i in np.flatnonzero(is_candidate.any(axis=0)):
        distance_sums[is_candidate[:, i], i] = clusters[i].distance_from(
            points[is_candidate[:, i]]
        )
    intra_distance = distance_sums[is_own_cluster] / np.maximum(sizes[own_idx] - 1, 1)
    inter_distance = np.where(is_own_cluster, np.inf, distance_sums / sizes).min(axis=1)
    scale = np.maximum(intra_distance, inter_distance)
    is_defined = (sizes[own_idx] > 1) & (scale > 0) & np.isfinite(scale)
    return np.divide(
        inter_distance - intra_distance,
        scale,
        out=np.zeros(len(own_idx)),
        where=is_defined,
    )
