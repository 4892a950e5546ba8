"""Find the connected components of a graph and assign them consecutive ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import DisjointSets
from perkline.clustering.points import batch_to_matrix
from perkline.operators.joins import lookup_join, summary_join
from perkline.runtime import SMALL_TABLE_ROWS, collect_if_small, materialize


def connected_components(
    edges: DataFrame, max_local_edges: int = SMALL_TABLE_ROWS, depth: int = 0
) -> DataFrame:
    """Map each ``node`` in the integer edge list ``(a, b)`` to the minimum node id in its ``component``.

    Uses randomised contraction: every node merges into a randomly ranked neighbour, which shrinks the
    graph by a constant factor regardless of topology (Bögeholz, Brand and Todor, ICDE 2020). This
    repeats until at most ``max_local_edges`` edges remain, which are then processed on the driver.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = materialize(canonical_edges.distinct())
    local_edges = collect_if_small(edges, max_local_edges)
    if local_edges is not None:
        return edges.sparkSession.createDataFrame(
            _compute_local_components(local_edges), "node bigint, component bigint"
        )

    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    hub_expr = F.expr(f"min_by(other, xxhash64({depth}, other)) AS hub")
    hubs = materialize(adjacency.groupBy("node").agg(hub_expr))
    # A contracted node takes its minimum member id, which preserves each component's minimum id.
    contracted_ids = hubs.groupBy("hub").agg(F.min("node").alias("merged"))
    node_mapping = materialize(
        lookup_join(hubs, contracted_ids, "hub").select("node", "merged")
    )
    for endpoint in ("a", "b"):
        mapped_edges = lookup_join(
            edges, node_mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = mapped_edges.drop(endpoint).withColumnRenamed("merged", endpoint)
    components = connected_components(edges, max_local_edges, depth + 1)
    resolved = lookup_join(
        node_mapping, components.withColumnRenamed("node", "merged"), "merged", "left"
    )
    return materialize(
        resolved.selectExpr("node", "coalesce(component, merged) AS component")
    )


def add_sorted_index(df: DataFrame, column: str, index_column: str) -> DataFrame:
    """Assign a zero-based sorted index to a column of distinct values, avoiding a single-partition sort."""
    sorted_df = materialize(
        df.orderBy(column).selectExpr(
            column,
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    partition_stats = sorted_df.groupBy("part").agg(
        F.expr("min(place) AS first"), F.expr("count(*) AS size")
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size - first AS shift"
    )
    return summary_join(sorted_df, offsets, "part").selectExpr(
        column, f"int(place + shift) AS {index_column}"
    )


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        batch_to_matrix(edges, ["a", "b"]), return_inverse=True
    )
    union_find = DisjointSets(len(nodes))
    union_find.unite(*endpoint_indices.reshape(-1, 2).T)
    return pa.table(
        {"node": nodes, "component": nodes[union_find.find(np.arange(len(nodes)))]}
    )
