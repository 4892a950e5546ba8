"""Find near-duplicate vectors by cosine similarity, using ``cross_polytope`` LSH with exact verification.

Identical vectors are deduplicated first. Bucket sizes are computed from ids alone, so vectors are shuffled
only to buckets with a candidate pair. Large buckets are split into bounded tiles that separate tasks compare.
Each pair is counted only in the first bucket where it collides, so tiles can return counts and a spanning
forest without materializing the full edge list.

Large clusters of near duplicates skip pairwise comparison. Vectors within half the threshold angle of a
common axis are all within the threshold of each other, so such a *clique* needs one check per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import DisjointSets
from perkline.functions.literals import double
from perkline.llm.arrays import (
    Batches,
    flatten_lists,
    to_list_array,
    column_to_numpy,
    slice_by_budget,
    run_offsets,
    rebatch_by_group,
)
from perkline.llm.components import find_component_roots, build_duplicate_id_edges
from perkline.llm.cross_polytope import CrossPolytopeLSH
from perkline.llm.steps import checkpoint_step
from perkline.operators.joins import lookup_join

MIN_COSINE = 0.95

# A tile compares about this many of a bucket's query vectors with this many of its indexed vectors.
TILE_SIZE = 128

_VALUES_PER_CHUNK = 1 << 16
_CLIQUE_TABLES = 3
_TILE_KEYS = ["bucket", "tile"]
_SIDES = ("visitors", "residents")


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (minimum connected id) and ``kept`` flag.

    Rows are linked if their ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.
    There are no false positives. The default ``lsh`` has over 99% recall at 0.95, and higher for closer pairs.

    Vectors of different dimensions are never linked, nor are those that are null, empty, all zero, or contain
    a null or non-finite value. Duplicate rows are linked like any identical vectors, and rows with the same id
    belong to one component. A row with a null id has no links or component and is not kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    rows = checkpoint_step(
        rows.selectExpr(
            "*", f"if({is_valid}, unhex(sha2(string(vector), 224)), NULL) AS digest"
        )
    )
    distinct = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        F.expr("min(vec_id) AS node"),
        F.expr("count(*) AS copies"),
        F.expr("first(vector) AS vector"),
    )
    nodes = checkpoint_step(
        _with_buckets(distinct, lsh).withColumn(
            "handle", F.monotonically_increasing_id()
        )
    )
    members = checkpoint_step(_assign_cliques(nodes, lsh, min_cosine, tile_size))
    cliques = checkpoint_step(
        members.groupBy("clique").agg(
            F.expr("sum(copies) AS size"), F.expr("min(node) AS head")
        )
    )
    clique_links = lookup_join(members, cliques, "clique").selectExpr(
        "handle", "node", "size - copies AS n_links", "head"
    )
    tiles = _assign_tiles(
        lookup_join(nodes, members.select("handle", "clique"), "handle", "left"),
        lsh,
        tile_size,
    )
    links = checkpoint_step(
        _compare_tiles(tiles, lsh, min_cosine).unionByName(clique_links)
    )
    edges = links.selectExpr("node AS a", "head AS b")
    roots = find_component_roots(
        edges.union(build_duplicate_id_edges(rows, nodes, "vec_id", "digest"))
    )
    results = (
        nodes.join(
            links.groupBy("handle").agg(F.expr("sum(n_links) AS n_links")),
            "handle",
            "left",
        )
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + nvl(n_links, 0) AS n_links",
            "nvl(root, node) AS root",
        )
    )
    valid_results = lookup_join(
        rows.filter("digest IS NOT NULL").drop("vector"),
        checkpoint_step(results),
        "digest",
    )
    invalid_nodes = rows.filter("digest IS NULL").selectExpr("vec_id AS node")
    invalid_results = lookup_join(invalid_nodes, roots, "node", "left").selectExpr(
        "node", "0L", "nvl(root, node)"
    )
    return (
        valid_results.selectExpr("vec_id", "n_links", "root AS component_id")
        .union(invalid_results)
        .selectExpr("*", "nvl(vec_id = component_id, false) AS kept")
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_buckets(nodes: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    width = lsh.tables * lsh.probes

    def hash_vectors(batches: Batches) -> Batches:
        for batch in batches:
            values, offsets = flatten_lists(batch["vector"])
            lengths = np.diff(offsets)
            buckets = np.empty((batch.num_rows, width), np.int64)
            for length in np.unique(lengths):
                row_indices = np.flatnonzero(lengths == length)
                for chunk in slice_by_budget(lengths[row_indices], _VALUES_PER_CHUNK):
                    vectors = _rescale_vectors(
                        values[offsets[row_indices[chunk], None] + np.arange(length)]
                    )
                    buckets[row_indices[chunk]] = lsh.buckets(vectors).reshape(
                        -1, width
                    )
            bucket_lists = to_list_array(
                buckets.ravel(), np.arange(batch.num_rows + 1) * width
            )
            yield batch.append_column("buckets", bucket_lists)

    schema = "digest binary, node bigint, copies bigint, vector array<double>, buckets array<bigint>"
    return nodes.mapInArrow(hash_vectors, schema)


def _assign_cliques(
    nodes: DataFrame, lsh: CrossPolytopeLSH, min_cosine: float, hot_threshold: int
) -> DataFrame:
    """Return nodes close to the mean direction of their largest hot bucket, with that bucket as ``clique``."""

    def dot(left: str, right: str) -> str:
        return f"reduce(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"

    entries = nodes.selectExpr(
        "handle", f"explode(slice(buckets, 1, {_CLIQUE_TABLES * lsh.probes})) AS bucket"
    )
    hot_buckets = checkpoint_step(
        entries.groupBy("bucket").count().filter(f"count > {hot_threshold}")
    )
    buckets_by_node = lookup_join(entries, hot_buckets, "bucket").groupBy("handle")
    candidates = checkpoint_step(
        buckets_by_node.agg(F.expr("max(struct(count, bucket)).bucket AS clique"))
        .join(nodes, "handle")
        .selectExpr("*", f"sqrt({dot('vector', 'vector')}) AS norm")
        .filter("norm BETWEEN 1e-100 AND 1e100")
        .selectExpr("handle", "node", "copies", "clique", "vector", "norm")
    )
    by_dimension = candidates.selectExpr(
        "clique", "norm", "posexplode(vector) AS (at, x)"
    ).groupBy("clique", "at")
    axes = by_dimension.agg(F.expr("sum(x / norm) AS x")).groupBy("clique")
    axes = checkpoint_step(
        axes.agg(F.expr("sort_array(collect_list(struct(at, x))).x AS axis"))
    )
    half_angle_cosine = double(math.sqrt((1 + min_cosine) / 2) + 1e-9)
    is_near_axis = f"{dot('vector', 'axis')} > {half_angle_cosine} * norm * sqrt({dot('axis', 'axis')})"
    return (
        lookup_join(candidates, axes, "clique")
        .filter(is_near_axis)
        .select("handle", "node", "copies", "clique")
    )


def _assign_tiles(nodes: DataFrame, lsh: CrossPolytopeLSH, tile_size: int) -> DataFrame:
    """Replicate each node to every tile where it is a query (``visits``) or is indexed (``resides``).

    A bucket's tiles form a grid of query rows and indexed columns; indexed nodes are also queries. The largest
    clique occupies the last rows and columns, and the tiles where those intersect are skipped.
    """
    entries = nodes.selectExpr(
        "handle", "clique", "posexplode(buckets) AS (slot, bucket)"
    ).selectExpr(
        "* EXCEPT (slot)",
        f"int(slot div {lsh.probes}) AS table",
        f"slot % {lsh.probes} = 0 AS home",
    )

    def grid_index_expr(side: str) -> str:
        return f"if(inside, outer_{side} + pmod(hash(handle), inner_{side}), pmod(hash(handle), outer_{side}))"

    def tile_ids_expr(side: str, tile: str) -> str:
        return f"transform(array_repeat(0, int(outer_{side} + if(inside, 0, inner_{side}))), (_, at) -> {tile})"

    row_tiles = tile_ids_expr("residents", "row * width + at")
    column_tiles = tile_ids_expr("visitors", "at * width + column")
    assignments = (
        lookup_join(
            entries, checkpoint_step(_plan_tile_grids(entries, tile_size)), "bucket"
        )
        .selectExpr(
            "*",
            "nvl(clique = largest, false) AS inside",
            "outer_residents + inner_residents AS width",
        )
        .selectExpr(
            "*",
            f"{grid_index_expr('visitors')} AS row",
            f"if(home, {grid_index_expr('residents')}, -1) AS column",
        )
        .selectExpr(
            "*",
            f"explode(if(home, array_union({row_tiles}, {column_tiles}), {row_tiles})) AS tile",
        )
        .selectExpr(
            "handle",
            "table",
            *_TILE_KEYS,
            "tile div width = row AS visits",
            "tile % width = column AS resides",
        )
    )
    return assignments.join(nodes.drop("digest"), "handle")


def _plan_tile_grids(entries: DataFrame, tile_size: int) -> DataFrame:
    """For each bucket with a pair, return its ``largest`` clique and grid sizes for that clique and the rest."""
    counts = F.expr("count(*) AS visitors"), F.expr("count_if(home) AS residents")
    bucket_sizes = (
        entries.groupBy("bucket").agg(*counts).filter("visitors > 1 AND residents > 0")
    )
    clique_sizes = (
        entries.filter("clique IS NOT NULL").groupBy("bucket", "clique").agg(*counts)
    )
    largest = clique_sizes.groupBy("bucket").agg(
        F.expr("max(struct(visitors, residents, clique)) AS top")
    )
    return bucket_sizes.join(largest, "bucket", "left").selectExpr(
        "bucket",
        "top.clique AS largest",
        *(f"ceil(nvl(top.{side}, 0) / {tile_size}) AS inner_{side}" for side in _SIDES),
        *(
            f"ceil(({side} - nvl(top.{side}, 0)) / {tile_size}) AS outer_{side}"
            for side in _SIDES
        ),
    )


def _compare_tiles(
    tiles: DataFrame, lsh: CrossPolytopeLSH, min_cosine: float
) -> DataFrame:
    """Return each tile's newly linked nodes with ``n_links`` (linked row count) and ``head`` (union-find root)."""

    def compare(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            copies = column_to_numpy(batch, "copies")
            components = DisjointSets(batch.num_rows)
            n_links = np.zeros(batch.num_rows, np.int64)
            for left, right in _find_new_edges(batch, lsh, min_cosine):
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
                components.unite(left, right)
            roots = batch["node"].take(components.find(np.arange(batch.num_rows)))
            columns = {
                "handle": batch["handle"],
                "node": batch["node"],
                "n_links": n_links,
                "head": roots,
            }
            yield pa.record_batch(columns).filter(n_links > 0)

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "handle"
    )
    return sorted_tiles.mapInArrow(
        compare, "handle bigint, node bigint, n_links bigint, head bigint"
    )


def _find_new_edges(
    batch: pa.RecordBatch, lsh: CrossPolytopeLSH, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's matching (query, indexed) row indices, excluding pairs that collided earlier."""
    values, offsets = flatten_lists(batch["vector"])
    buckets = flatten_lists(batch["buckets"])[0].reshape(-1, lsh.tables, lsh.probes)
    is_query, is_indexed, tables = (
        column_to_numpy(batch, name) for name in ("visits", "resides", "table")
    )
    cliques = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    group_ids = np.where(cliques >= 0, cliques, -1 - np.arange(batch.num_rows))
    for start, stop in pairwise(
        run_offsets(*(column_to_numpy(batch, name) for name in _TILE_KEYS)).tolist()
    ):
        vectors = _rescale_vectors(
            values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        )
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        queries = np.flatnonzero(is_query[start:stop])
        indexed = np.flatnonzero(is_indexed[start:stop])
        cosines = (
            vectors[queries]
            @ vectors[indexed].T
            / (norms[queries, None] * norms[indexed])
        )
        is_cross_group = group_ids[start + queries, None] != group_ids[start + indexed]
        left, right = np.nonzero((cosines >= min_cosine) & is_cross_group)
        left = start + queries[left]
        right = start + indexed[right]
        for table in range(tables[start] + 1):
            if not len(left):
                break
            left_buckets = buckets[left, table]
            right_buckets = buckets[right, table]
            reverse_collision = (right_buckets == left_buckets[:, :1]).any(axis=1)
            if table < tables[start]:
                is_duplicate = reverse_collision | (
                    left_buckets == right_buckets[:, :1]
                ).any(axis=1)
            else:
                # If both nodes probe each other's primary bucket, the one with the lower handle counts the pair.
                is_duplicate = reverse_collision & (right < left)
            left = left[~is_duplicate]
            right = right[~is_duplicate]
        else:
            yield left, right
