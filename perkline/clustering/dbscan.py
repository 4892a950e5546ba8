"""Exact DBSCAN (Ester et al., KDD 1996) in any number of dimensions.

Standardised user features occupy a bounded space, so the number of pairs within a fixed radius grows
quadratically with the number of users. This implementation avoids enumerating those pairs:

1. A k-nearest-neighbour search finds core points: those whose ``min_samples``-th nearest row is
   within ``eps``.
2. Each region connects its own core points and labels each group with its minimum point id.
3. A core point is replicated to a nearby region only if that region contains a lower label. This
   yields a small graph of adjacent labels, whose connected components are the clusters.
4. Non-core points have fewer than ``min_samples`` neighbours, so step 1 has already found them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.components import connected_components, add_sorted_index
from perkline.clustering.geometry import (
    DisjointSets,
    box_gaps,
    get_box_bounds,
    distances,
    build_kd_tree,
)
from perkline.clustering.neighbours import search_all_regions, search_own_region
from perkline.clustering.points import (
    alias_as_axes,
    distinct_points,
    ids_to_arrow,
    batch_to_matrix,
    seeded_uniform,
)
from perkline.clustering.regions import POINTS_PER_REGION, Regions
from perkline.functions.literals import double
from perkline.operators.joins import lookup_join
from perkline.runtime import fits_broadcast, run_in_parallel, materialize
from perkline.schemas import NOISE_CLUSTER_ID

EPS = 0.5
MIN_SAMPLES = 5

# When regions are much smaller than the radius, each point is replicated to many of them. Above this
# region count, a pre-pass on a sample of points merges most labels first to reduce the fan-out.
_MAX_REGIONS_WITHOUT_PREPASS = 16

_LEAF_SIZE = 128
_MAX_LEAVES_PER_STEP = 64


def dbscan(
    df: DataFrame,
    coordinates: Sequence[str],
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    key: str = "user_id",
    region_capacity: int = POINTS_PER_REGION,
) -> DataFrame:
    """Cluster the rows with DBSCAN, adding ``cluster_id`` and ``is_core`` columns.

    Rows within ``eps`` are neighbours, and a row with at least ``min_samples`` neighbours, including
    itself, is core. Clusters are numbered from 0 in order of their minimum core key. A non-core row
    takes the lowest cluster id among its core neighbours, or ``NOISE_CLUSTER_ID`` if it has none.
    The result is independent of row order.
    """
    density = _DensityProfile.measure(
        df, coordinates, [eps], min_samples, key, region_capacity
    )
    points = materialize(density.labels(eps))
    axes = density.regions.axes
    cluster_ids = add_sorted_index(
        points.where("point_id = label"), "label", "cluster_id"
    )
    clustered = lookup_join(points.where("label IS NOT NULL"), cluster_ids, "label")
    noise = points.where("label IS NULL").withColumn(
        "cluster_id", F.lit(NOISE_CLUSTER_ID)
    )
    assignments = clustered.unionByName(noise).select(*axes, "cluster_id", "is_core")
    # The planner can't estimate a join's size, so use ``points``, which has as many rows and more columns.
    keyed_df = df.selectExpr("*", *alias_as_axes(coordinates))
    return lookup_join(keyed_df, assignments, axes, fits=fits_broadcast(points)).drop(
        *axes
    )


def compare_radii(
    df: DataFrame,
    coordinates: Sequence[str],
    radii: Sequence[float],
    min_samples: int = MIN_SAMPLES,
    key: str = "user_id",
) -> DataFrame:
    """Return one row of cluster statistics per radius. All radii share a single neighbour search."""
    density = _DensityProfile.measure(
        df, coordinates, radii, min_samples, key, POINTS_PER_REGION
    )

    def summarize(eps: float) -> DataFrame:
        size_exprs = (
            F.expr("sum(weight) AS size"),
            F.expr("sum(if(is_core, weight, 0)) AS cores"),
        )
        clusters = density.labels(eps).groupBy("label").agg(*size_exprs)
        return clusters.selectExpr(
            f"{double(eps)} AS eps",
            "int(count(label)) AS n_clusters",
            "ifnull(sum(cores), 0) AS n_core",
            "ifnull(sum(size - cores) FILTER (WHERE label IS NOT NULL), 0) AS n_border",
            "ifnull(sum(size) FILTER (WHERE label IS NULL), 0) AS n_noise",
            "ifnull(max(size) FILTER (WHERE label IS NOT NULL), 0) AS largest_cluster",
        )

    return reduce(
        DataFrame.union, run_in_parallel(df.sparkSession, summarize, radii).values()
    )


@dataclass(frozen=True)
class _DensityProfile:
    """Points with their ``core_distance``, plus the ``nearest`` neighbours of potentially non-core points."""

    regions: Regions
    points: DataFrame

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        coordinates: Sequence[str],
        radii: Sequence[float],
        min_samples: int,
        key: str,
        region_capacity: int,
    ) -> _DensityProfile:
        """Search for neighbours only as far as needed to classify every point at each of ``radii``."""
        min_radius, max_radius = min(radii), max(radii)
        if min_radius <= 0:
            raise ValueError(f"the radius must be positive, got {min_radius}")
        unique_points = distinct_points(df, coordinates, key)
        regions = Regions.cut(unique_points, len(coordinates), region_capacity)
        points = search_own_region(regions, min_samples, enough=min_radius)
        is_unresolved = f"reach > {double(min_radius)}"
        neighbours = search_all_regions(
            regions, points, is_unresolved, min_samples, limit=max_radius
        )
        with_neighbours = points.where(is_unresolved).join(
            neighbours.select("point_id", "nearest"), "point_id"
        )
        all_points = with_neighbours.unionByName(
            points.where(f"NOT {is_unresolved}"), allowMissingColumns=True
        )
        core_distance = F.expr(
            f"coalesce(get(nearest, {min_samples - 1}).distance, reach)"
        )
        return cls(
            regions, materialize(all_points.withColumn("core_distance", core_distance))
        )

    def labels(self, eps: float) -> DataFrame:
        """Return each point with ``is_core`` and ``label`` (its cluster's minimum core id, null for noise)."""
        columns = ["point_id", "weight", *self.regions.axes]
        is_core = f"core_distance <= {double(eps)}"
        cores = _label_within_regions(
            self.regions, self.points.where(is_core).select("region", *columns), eps
        )
        if len(self.regions) > _MAX_REGIONS_WITHOUT_PREPASS:
            is_sampled = (
                f"{seeded_uniform('point_id', 2)} <= {double(1 / len(self.regions))}"
            )
            cores = materialize(
                _merge_across_regions(self.regions, cores, eps, travelling=is_sampled)
            )
        cores = _merge_across_regions(self.regions, cores, eps, travelling="true")

        neighbour_pairs = self.points.where(f"NOT {is_core}").selectExpr(
            *columns, "inline(nearest)"
        )
        non_cores = (
            neighbour_pairs.where(f"distance <= {double(eps)}")
            .join(
                cores.selectExpr("point_id AS neighbour_id", "label"),
                "neighbour_id",
                "left",
            )
            .groupBy(*columns)
            .agg(F.expr("min(label) AS label"), F.expr("false AS is_core"))
        )
        return cores.selectExpr(*columns, "label", "true AS is_core").union(non_cores)


def _label_within_regions(regions: Regions, cores: DataFrame, eps: float) -> DataFrame:
    """Label core points by their connected component within each region."""
    axes = regions.axes

    def label_region(table: pa.Table) -> pa.Table:
        points = batch_to_matrix(table, axes)
        ids = table["point_id"].to_numpy()
        return table.append_column(
            "label", ids_to_arrow(_merge_labels(points, ids, eps))
        )

    return materialize(
        regions.group(cores).applyInArrow(
            label_region, f"{cores.schema.toDDL()}, label bigint"
        )
    )


def _merge_across_regions(
    regions: Regions, cores: DataFrame, eps: float, travelling: str
) -> DataFrame:
    """Merge adjacent labels across regions, replicating only points that match the ``travelling`` predicate."""
    axes = regions.axes
    lows = np.full((len(regions), len(axes)), np.inf)
    highs = -lows
    min_labels = np.zeros(len(regions), dtype=np.int64)
    bound_exprs = [
        F.expr(f"array({', '.join(f'{agg}({x})' for x in axes)})")
        for agg in ("min", "max")
    ]
    for region, low, high, label in (
        cores.groupBy("region").agg(*bound_exprs, F.min("label")).collect()
    ):
        lows[region], highs[region], min_labels[region] = low, high, label

    def find_label_edges(table: pa.Table) -> pa.Table:
        old_labels = table["label"].to_numpy()
        new_labels = _merge_labels(batch_to_matrix(table, axes), old_labels, eps)
        pairs = pd.DataFrame({"a": old_labels, "b": new_labels})[
            old_labels != new_labels
        ].drop_duplicates()
        return pa.table(
            {endpoint: ids_to_arrow(ids.to_numpy()) for endpoint, ids in pairs.items()}
        )

    local_points = cores.selectExpr(
        "region", "point_id", "label", *axes, f"{double(eps)} AS radius"
    )
    replicated_points = regions.route(
        local_points.where(travelling), (lows, highs), min_labels
    )
    label_edges = regions.host(
        local_points, replicated_points, find_label_edges, "a bigint, b bigint"
    )
    label_mapping = connected_components(label_edges).withColumnRenamed("node", "label")
    relabelled = lookup_join(cores, label_mapping, "label", "left")
    return relabelled.withColumn("label", F.expr("coalesce(component, label)")).drop(
        "component"
    )


def _merge_labels(points: np.ndarray, labels: np.ndarray, eps: float) -> np.ndarray:
    """Return the minimum label in each point's connected component.

    Points are connected if they share a label or lie within ``eps``. Each k-d tree leaf is compared
    with itself and the later leaves in range, nearest first. Once all its points belong to one set,
    leaves and points already in that set are skipped, which prunes nearly all of them in dense areas.
    """
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    union_find = DisjointSets(len(unique_labels))
    leaves = build_kd_tree(points, _LEAF_SIZE).leaves()
    lows, highs = get_box_bounds(leaves)
    representatives = label_indices[[leaf.members[0] for leaf in leaves]]
    is_clique = distances(highs - lows, np.zeros_like(lows[:1]))[:, 0] <= eps
    for i in np.flatnonzero(is_clique):
        union_find.unite(
            label_indices[leaves[i].members],
            np.full(len(leaves[i].members), representatives[i]),
        )

    for i, leaf in enumerate(leaves):
        gaps = box_gaps(leaf.low, leaf.high, lows[i:], highs[i:])
        queue, batch_size = (
            i + np.argsort(gaps, kind="stable")[: np.count_nonzero(gaps <= eps)],
            1,
        )
        while len(queue):
            candidates = np.concatenate([leaves[j].members for j in queue[:batch_size]])
            queue, batch_size = queue[batch_size:], min(
                4 * batch_size, _MAX_LEAVES_PER_STEP
            )
            roots = union_find.find(label_indices[leaf.members])
            is_connected = roots.min() == roots.max()
            if is_connected:
                candidates = candidates[
                    union_find.find(label_indices[candidates]) != roots[0]
                ]
                queue = queue[
                    ~is_clique[queue]
                    | (union_find.find(representatives[queue]) != roots[0])
                ]
            candidates = candidates[
                box_gaps(points[candidates], points[candidates], leaf.low, leaf.high)
                <= eps
            ]
            within_eps = distances(points[leaf.members], points[candidates]) <= eps
            member_idx, candidate_idx = np.nonzero(
                within_eps.any(axis=0, keepdims=True) if is_connected else within_eps
            )
            union_find.unite(
                roots[member_idx], label_indices[candidates[candidate_idx]]
            )
    return unique_labels[union_find.find(label_indices)]
