"""Exact k-nearest-neighbour search.

A local search within a point's own region gives an upper bound on its k-th neighbour distance. The
point is then replicated to every region within that distance, and each returns at most k
candidates. Every row at a point counts as a neighbour, including the query row itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import (
    box_gaps,
    get_box_bounds,
    distances,
    build_kd_tree,
)
from perkline.clustering.points import alias_as_axes, distinct_points, batch_to_matrix
from perkline.clustering.regions import POINTS_PER_REGION, Regions
from perkline.functions.literals import double
from perkline.operators.joins import lookup_join
from perkline.runtime import materialize

_LEAF_SIZE = 128
_MAX_LEAVES_PER_STEP = 16


def kth_distances(
    df: DataFrame,
    coordinates: Sequence[str],
    k: int,
    key: str = "user_id",
    region_capacity: int = POINTS_PER_REGION,
) -> DataFrame:
    """Add ``core_distance``, the distance to the k-th nearest row; null with fewer than k rows."""
    regions = Regions.cut(
        distinct_points(df, coordinates, key), len(coordinates), region_capacity
    )
    points = search_own_region(regions, k)
    interior_df = points.filter("inland").selectExpr(
        *regions.axes, "reach AS core_distance"
    )
    boundary_df = search_all_regions(regions, points, "NOT inland", k).selectExpr(
        *regions.axes, f"get(nearest, {k - 1}).distance AS core_distance"
    )
    keyed_df = df.selectExpr("*", *alias_as_axes(coordinates))
    return lookup_join(keyed_df, interior_df.union(boundary_df), regions.axes).drop(
        *regions.axes
    )


def search_own_region(regions: Regions, k: int, enough: float = 0.0) -> DataFrame:
    """Return the points with ``reach``, a radius that contains k rows from the point's own region.

    This is the smallest such radius unless it is at most ``enough``, the early-stopping threshold.
    It is infinite if the region has fewer than k rows. ``inland`` flags interior points, whose
    radius lies entirely within the region.
    """
    if k < 1:
        raise ValueError(f"the number of neighbours must be at least 1, got {k}")
    axes, (lows, highs) = regions.axes, regions.cells

    def search(table: pa.Table) -> pa.Table:
        points = batch_to_matrix(table, axes)
        region = table["region"][0].as_py()
        knn_dists, _ = _find_k_nearest(
            points, np.inf, points[_repeat_indices_by_weight(table, k)], k, enough
        )
        radius = knn_dists.max(axis=1)
        boundary_dists = np.minimum(points - lows[region], highs[region] - points).min(
            axis=1
        )
        return table.append_column("reach", [radius]).append_column(
            "inland", [radius < boundary_dists]
        )

    schema = (
        f"{regions.points.schema.toNullable().toDDL()}, reach double, inland boolean"
    )
    return materialize(regions.group(regions.points).applyInArrow(search, schema))


def search_all_regions(
    regions: Regions,
    points: DataFrame,
    query_filter: str,
    k: int,
    limit: float = math.inf,
) -> DataFrame:
    """Find the nearest neighbours of the ``search_own_region`` points that match ``query_filter``.

    The ``nearest`` column is an ascending array of (``distance``, ``neighbour_id``) structs for up to
    k rows within distance ``limit``.
    """
    axes = regions.axes

    def search(table: pa.Table) -> pa.Table:
        coords = batch_to_matrix(table, axes)
        is_query = table["visiting"].to_numpy()
        repeated_idx = _repeat_indices_by_weight(table, k)
        query_idx = np.flatnonzero(is_query)
        ref_idx = repeated_idx[~is_query[repeated_idx]]
        radius = table["radius"].to_numpy()[query_idx]
        knn_dists, knn_idx = _find_k_nearest(
            coords[query_idx], radius, coords[ref_idx], k
        )
        row_idx, col_idx = np.nonzero(
            np.isfinite(knn_dists) & (knn_dists <= radius[:, None])
        )
        return (
            table.select(["point_id", *axes])
            .take(query_idx[row_idx])
            .append_column("distance", [knn_dists[row_idx, col_idx]])
            .append_column(
                "neighbour_id",
                table["point_id"].take(ref_idx[knn_idx[row_idx, col_idx]]),
            )
        )

    columns = (
        "region",
        "point_id",
        "weight",
        *axes,
        f"least(reach, {double(limit)}) AS radius",
    )
    replicas_df = regions.route(
        points.filter(query_filter).selectExpr(*columns), regions.cells
    )
    axes_ddl = ", ".join(f"{axis} double" for axis in axes)
    schema = f"point_id bigint, {axes_ddl}, distance double, neighbour_id bigint"
    # collect_list is bounded: at most k candidates for each region the point was replicated to.
    nearest_expr = f"slice(sort_array(collect_list(struct(distance, neighbour_id))), 1, {k}) AS nearest"
    candidates = regions.host(points.selectExpr(*columns), replicas_df, search, schema)
    return candidates.groupBy("point_id", *axes).agg(F.expr(nearest_expr))


def _repeat_indices_by_weight(points: pa.Table, k: int) -> np.ndarray:
    """Repeat each point's index by its weight, capped at k since extra copies can't affect the result."""
    return np.repeat(np.arange(len(points)), np.minimum(points["weight"].to_numpy(), k))


def _find_k_nearest(
    queries: np.ndarray,
    radius: np.ndarray | float,
    ref_points: np.ndarray,
    k: int,
    enough: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's k nearest ``ref_points``, unsorted.

    The k-d tree leaves are scanned nearest first. A query stops when the remaining leaves are beyond
    its radius or its current k-th distance, or when it has k neighbours within ``enough``.
    """
    radius = np.broadcast_to(radius, len(queries))
    knn_dists = np.full((len(queries), k), np.inf)
    knn_idx = np.zeros((len(queries), k), dtype=int)
    leaves = build_kd_tree(ref_points, _LEAF_SIZE).leaves()
    lows, highs = get_box_bounds(leaves)
    for query_leaf in build_kd_tree(queries, _LEAF_SIZE).leaves():
        box_dists = box_gaps(query_leaf.low, query_leaf.high, lows, highs)
        queue, active, step = np.argsort(box_dists), query_leaf.members, 1
        while len(queue):
            kth_dists = knn_dists[active].max(axis=1)
            bound = np.minimum(kth_dists, radius[active])
            unfinished = (kth_dists > enough) & (bound >= box_dists[queue[0]])
            if not unfinished.any():
                break
            active, queue = (
                active[unfinished],
                queue[box_dists[queue] <= bound[unfinished].max()],
            )
            ref_idx = np.concatenate([leaves[leaf].members for leaf in queue[:step]])
            merged_dists = np.hstack(
                [knn_dists[active], distances(queries[active], ref_points[ref_idx])]
            )
            merged_idx = np.hstack(
                [knn_idx[active], np.broadcast_to(ref_idx, (len(active), len(ref_idx)))]
            )
            top_k = np.argpartition(merged_dists, k - 1, axis=1)[:, :k]
            knn_dists[active] = np.take_along_axis(merged_dists, top_k, axis=1)
            knn_idx[active] = np.take_along_axis(merged_idx, top_k, axis=1)
            queue, step = queue[step:], min(2 * step, _MAX_LEAVES_PER_STEP)
    return knn_dists, knn_idx
