"""Distributed connected components of the duplicate graph. Edges are never collected to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import DisjointSets
from perkline.llm.arrays import Batches, column_to_numpy
from perkline.llm.steps import checkpoint_step
from perkline.operators.joins import lookup_join

# Maximum number of edges that a task contracts in memory at a time.
MAX_LOCAL_EDGES = 500_000


def find_component_roots(
    edges_df: DataFrame, links_in_memory: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Given integer edges ``(a, b)``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes get no row of their own. In each iteration, every node takes its smallest neighbour as its
    parent and edge endpoints are replaced by their parents, halving path lengths (Liu and Tarjan,
    SOSA 2019). Each task also contracts its local edges. The edge count never increases.
    """

    def contract_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            for start in range(0, batch.num_rows, links_in_memory):
                pending.append(batch[start : start + links_in_memory])
                if sum(map(len, pending)) >= links_in_memory:
                    yield _contract_to_stars(pa.concat_batches(pending))
                    pending = []
        if pending:
            yield _contract_to_stars(pa.concat_batches(pending))

    n_partitions = None
    while True:
        canonical_df = (
            edges_df.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        canonical_df = (
            canonical_df.coalesce(n_partitions) if n_partitions else canonical_df
        )
        contracted_df = checkpoint_step(
            canonical_df.mapInArrow(contract_partition, "node bigint, root bigint")
        )
        if _is_star_forest(contracted_df):
            return contracted_df
        # Larger partitions allow more local contraction, but keep at least one partition per core.
        n_partitions = max(
            contracted_df.count() // links_in_memory,
            contracted_df.sparkSession.sparkContext.defaultParallelism,
        )
        parents_df = checkpoint_step(
            contracted_df.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(n_partitions)
        )
        joined_df = lookup_join(contracted_df, parents_df, "node")
        joined_df = lookup_join(
            joined_df, parents_df.toDF("root", "above"), "root", "left"
        )
        edges_df = joined_df.selectExpr(
            "if(root = parent, node, parent) AS a", "coalesce(above, root) AS b"
        )


def build_duplicate_id_edges(
    df: DataFrame, nodes_df: DataFrame, id_col: str, content_col: str
) -> DataFrame:
    """Build edges from each duplicated ID in ``id_col`` to the ``node`` of each of its ``content_col`` values."""
    id_content_df = df.selectExpr(f"{id_col} AS a", content_col).filter("a IS NOT NULL")
    duplicate_ids_df = checkpoint_step(
        id_content_df.groupBy("a").count().filter("count > 1").select("a")
    )
    contents_df = lookup_join(
        id_content_df, duplicate_ids_df, "a", "left_semi"
    ).distinct()
    return lookup_join(
        contents_df, nodes_df.selectExpr(content_col, "node AS b"), content_col
    ).select("a", "b")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every child ``node`` appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_child)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoint_idx = np.unique(
        [column_to_numpy(edges, "a"), column_to_numpy(edges, "b")], return_inverse=True
    )
    union_find = DisjointSets(len(nodes))
    union_find.unite(*endpoint_idx.reshape(2, -1))
    roots = nodes[union_find.find(np.arange(len(nodes)))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
