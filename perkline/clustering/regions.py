"""Spatial partitioning into regions with similar point counts, each small enough for one task.

Split boundaries are computed from a sample, much as in Spark's range partitioning, so dense areas
get smaller regions. A point whose search radius extends into another region is sent there as a
*replica*, flagged by the ``visiting`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from perkline.clustering.geometry import BoundingBox, box_gaps, build_kd_tree
from perkline.clustering.points import axis_names, batch_to_matrix, seeded_uniform
from perkline.functions.literals import double
from perkline.runtime import materialize, create_local_dataframe

POINTS_PER_REGION = 100_000
MIN_POINTS_PER_REGION = 256
SAMPLED_PER_REGION = 32

_CHECKS_PER_CHUNK = 2**18
_REPLICAS_PER_CHUNK = 2**14

Bounds = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Regions:
    """``points`` with a ``region`` column, and the bounds of the ``cells`` that partition the space."""

    points: DataFrame
    axes: list[str]
    cells: Bounds
    n_points: int
    capacity: int

    @classmethod
    def cut(
        cls,
        points: DataFrame,
        dimensions: int,
        capacity: int | Callable[[int], int] = POINTS_PER_REGION,
    ) -> Regions:
        """Partition the output of ``distinct_points``. ``capacity`` may be a function of the point count."""
        points = materialize(points)
        axes = axis_names(dimensions)
        n_points = points.count()
        capacity = capacity(n_points) if callable(capacity) else capacity
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        n_regions = max(
            n_points / capacity, min(parallelism, n_points / MIN_POINTS_PER_REGION), 2
        )
        fraction = n_regions * SAMPLED_PER_REGION / max(n_points, 1)
        sample_df = points.where(
            f"{seeded_uniform('point_id', 0)} <= {double(fraction)}"
        ).select(*axes)
        # Append the origin so that the tree can be built even if the sample is empty.
        sample = np.vstack(
            [batch_to_matrix(sample_df.toArrow(), axes), np.zeros(dimensions)]
        )
        # Leaves end up with between leaf_size / 2 and leaf_size points, so scale up the target.
        leaf_size = math.ceil(1.4 * len(sample) / n_regions)
        assign_region, cells = _build_partitioner(build_kd_tree(sample, leaf_size))
        assigned_df = points.withColumn(
            "region", F.pandas_udf(assign_region, "int")(*axes)
        )
        return cls(assigned_df, axes, cells, n_points, capacity)

    def __len__(self) -> int:
        return len(self.cells[0])

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by region, with one partition per region."""
        return df.repartitionById(len(self), "region").groupBy("region")

    def apply(
        self, df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each region's rows, with one task per region."""
        return self.group(df).applyInPandas(func, schema)

    def extents(self, df: DataFrame) -> Bounds:
        """Return the bounding box of each region's rows. An empty region's box is at infinite distance."""
        lows = np.full((len(self), len(self.axes)), np.inf)
        highs = -lows
        bound_exprs = [F.array(*map(agg_fn, self.axes)) for agg_fn in (F.min, F.max)]
        for region, low, high in df.groupBy("region").agg(*bound_exprs).collect():
            lows[region], highs[region] = low, high
        return lows, highs

    def route(
        self, df: DataFrame, boxes: Bounds, min_labels: np.ndarray | None = None
    ) -> DataFrame:
        """Replicate each row to every region that ``route_to_regions`` selects for it."""
        axes = self.axes

        def replicate_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for group in (
                group for batch in batches for _, group in batch.groupby("region")
            ):
                for row_idx, regions in route_to_regions(
                    group, axes, boxes, min_labels
                ):
                    yield group.iloc[row_idx].assign(region=regions)

        return df.sortWithinPartitions("region").mapInPandas(replicate_rows, df.schema)

    def host(
        self,
        local_df: DataFrame,
        replicas_df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each region that has both local rows and replicas.

        To avoid a copy, both are passed in one Arrow table, with ``visiting`` true for replicas.
        A region with more replicas than its capacity is salted into several buckets (``party``),
        each with its own copy of the local rows.
        """

        def process_group(table: pa.Table) -> pa.Table:
            is_replica = table["visiting"].to_numpy()
            if is_replica.all() or not is_replica.any():
                return pa.table({})
            return func(table)

        if self.n_points > self.capacity:
            # Replicas are counted and then processed, so materialize them to avoid routing twice.
            replicas_df = materialize(replicas_df)
        combined_df = local_df.selectExpr("*", "false AS visiting").unionByName(
            replicas_df.selectExpr("*", "true AS visiting")
        )
        if self.n_points <= self.capacity:
            return self.group(combined_df).applyInArrow(process_group, schema)
        plan_df, total_buckets = self._plan_parties(replicas_df)
        hashed_bucket = "array(first + pmod(hash(point_id), parties))"
        all_buckets = "sequence(first, first + parties - 1)"
        return (
            combined_df.join(F.broadcast(plan_df), "region")
            .selectExpr(
                *combined_df.columns,
                f"explode(if(visiting, {hashed_bucket}, {all_buckets})) AS party",
            )
            .repartitionById(total_buckets, "party")
            .groupBy("party")
            .applyInArrow(process_group, schema)
        )

    def _plan_parties(self, replicas_df: DataFrame) -> tuple[DataFrame, int]:
        """Return each target region's ``first`` bucket id and bucket count (``parties``), plus the total."""
        plan, total_buckets = [], 0
        for region, n_replicas in replicas_df.groupBy("region").count().collect():
            n_buckets = math.ceil(n_replicas / self.capacity)
            plan.append((region, total_buckets, n_buckets))
            total_buckets += n_buckets
        schema = "region int, first int, parties int"
        return create_local_dataframe(replicas_df.sparkSession, plan, schema), max(
            total_buckets, 1
        )


def route_to_regions(
    group: pd.DataFrame, axes: list[str], boxes: Bounds, min_labels: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair one region's rows with every region whose bounding box is within their ``radius``.

    Yields chunks of (row indices, target regions). If ``min_labels`` is given, a row is routed only
    to other regions that contain a lower ``label`` than its own. Regions are pruned by label and by
    the group's bounding box before any per-point distance is computed.
    """
    (lows, highs), points, radius = (
        boxes,
        group[axes].to_numpy(),
        group["radius"].to_numpy(),
    )
    if min_labels is None:
        labels = np.ones(len(group))
        min_labels = np.zeros(len(lows))
        regions = np.arange(len(lows))
    else:
        labels = group["label"].to_numpy()
        regions = np.setdiff1d(
            np.flatnonzero(min_labels < labels.max()), group["region"].iloc[:1]
        )
    dists = box_gaps(
        points.min(axis=0), points.max(axis=0), lows[regions], highs[regions]
    )
    regions, dists = regions[dists <= radius.max()], dists[dists <= radius.max()]
    chunk_size = max(_CHECKS_PER_CHUNK // len(group), 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(regions), chunk_size)
    ):
        pairs = np.argwhere(
            (labels[:, None] > min_labels[regions[chunk]])
            & (radius[:, None] >= dists[chunk])
        )
        for start in range(0, len(pairs), _REPLICAS_PER_CHUNK):
            row_idx, region_idx = pairs[start : start + _REPLICAS_PER_CHUNK].T
            targets = regions[chunk][region_idx]
            in_range = (
                box_gaps(
                    points[row_idx], points[row_idx], lows[targets], highs[targets]
                )
                <= radius[row_idx]
            )
            if in_range.any():
                yield row_idx[in_range], targets[in_range]


def _build_partitioner(root: BoundingBox) -> tuple[Callable[..., pd.Series], Bounds]:
    """Return a function from coordinates to region id, and the cell bounds (outer cells are unbounded)."""
    unbounded = np.full(len(root.low), np.inf)
    nodes, cells, left_child = [root], [(-unbounded, unbounded)], []
    # Breadth-first traversal: both lists grow during iteration, and sibling nodes are adjacent.
    for node, (low, high) in zip(nodes, cells, strict=True):
        left_child.append(len(nodes) if node.halves else -1)
        if node.halves:
            axis_mask = np.arange(len(low)) == node.axis
            nodes += node.halves
            cells += [
                (low, np.where(axis_mask, node.cut, high)),
                (np.where(axis_mask, node.cut, low), high),
            ]
    left_child = np.array(left_child)
    split_axis = np.array([node.axis for node in nodes])
    split_value = np.array([node.cut for node in nodes])
    is_leaf = left_child < 0
    region_ids = is_leaf.cumsum() - 1

    def assign_region(*coordinates: pd.Series) -> pd.Series:
        points = np.column_stack(coordinates)
        node_idx = np.zeros(len(points), dtype=int)
        while len(active := np.flatnonzero(~is_leaf[node_idx])):
            parent = node_idx[active]
            node_idx[active] = left_child[parent] + (
                points[active, split_axis[parent]] > split_value[parent]
            )
        return pd.Series(region_ids[node_idx])

    region_cells = np.array(cells)[is_leaf]
    return assign_region, (region_cells[:, 0], region_cells[:, 1])
