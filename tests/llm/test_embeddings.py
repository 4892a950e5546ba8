import numpy as np
import pytest

from perkline.llm import queries
from perkline.llm.cross_polytope import CrossPolytopeLSH, rotate
from perkline.llm.embeddings import group_near_duplicate_vectors
from tests.llm.corpus import make_df, find_connected_components, stored
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_rows(adjacency):
    adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    roots = find_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def test_fast_transform_matches_hadamard_matrix():
    hadamard = (-1.0) ** np.bitwise_count(np.arange(32)[:, None] & np.arange(32))
    assert np.allclose(
        rotate(np.eye(32, dtype=np.float32), np.ones((1, 32, 1), np.float32)),
        hadamard / 32**0.5,
    )


@pytest.mark.parametrize("length", [3, 64, 300])
def test_lsh_has_high_recall_at_similarity_threshold(length):
    base, orthogonal = np.random.default_rng(length).normal(size=(2, 1000, length))
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    left_buckets, right_buckets = (
        CrossPolytopeLSH().buckets(vectors)
        for vectors in (base, 0.95 * base + (1 - 0.95**2) ** 0.5 * orthogonal)
    )
    collisions = (left_buckets == right_buckets[:, :, :1]) | (
        right_buckets == left_buckets[:, :, :1]
    )
    assert collisions.any(axis=(1, 2)).mean() > 0.99


def test_each_verified_pair_counts_once_across_tables_probes_and_tiles(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(40, 64)))
    assigned_centroids = centroids[
        np.concatenate([np.zeros(150, int), rng.integers(40, size=250)])
    ]
    vectors = assigned_centroids + rng.normal(
        size=assigned_centroids.shape
    ) * rng.uniform(0.005, 0.04, (400, 1))
    vectors = np.concatenate([vectors, vectors[[0] * 100 + [200, 200, 201]]])
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    buckets = CrossPolytopeLSH().buckets(vectors)
    is_candidate = np.array(
        [(probes[None] == buckets[:, :, :1]).any(axis=(1, 2)) for probes in buckets]
    )
    adjacency = is_similar & (is_candidate | is_candidate.T)
    assert adjacency.sum() > 0.995 * is_similar.sum()
    result = group_near_duplicate_vectors(
        make_df(spark, list(enumerate(vectors.tolist())), SCHEMA), tile_size=32
    )
    assert_same_rows(result, expected_rows(adjacency))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [1 + rng.normal(0, 0.03, (30_000, 32)), rng.normal(size=(100, 32))]
    )
    result = group_near_duplicate_vectors(
        make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    expected = [(node, 29_999, 0, node == 0) for node in range(30_000)]
    assert_same_rows(
        result, expected + [(node, 0, node, True) for node in range(30_000, 30_100)]
    )


def test_query_matches_brute_force(spark, medium_dir):
    rows = sorted(stored(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = normalize_vectors(np.array([row["embedding"] for row in rows]))
    result = queries.embedding_dedup(spark, medium_dir)
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(result, expected_rows(vectors @ vectors.T >= 0.95))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (22, [1e-200, 2e-200]),
    ]
    rows += [
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        (30, [1.0] * 5000),
        (31, [2.0] * 5000),
    ]
    expected = [(node, 0, node, True) for node in [*range(12), 23, 24]]
    expected += [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (22, 3, 20, False),
        (None, 0, None, False),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(
        group_near_duplicate_vectors(make_df(spark, rows, SCHEMA)), expected
    )


def test_id_with_multiple_vectors_merges_components(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    rows = [
        (1, unit_x),
        (2, unit_y),
        (9, unit_x),
        (9, unit_y),
        (9, None),
        (4, None),
        (4, None),
        (6, None),
        (6, unit_x),
    ]
    expected = [
        (1, 2, 1, True),
        (2, 1, 1, False),
        (9, 2, 1, False),
        (9, 1, 1, False),
        (9, 0, 1, False),
    ]
    expected += [(4, 0, 4, True)] * 2 + [(6, 0, 1, False), (6, 2, 1, False)]
    assert_same_rows(
        group_near_duplicate_vectors(make_df(spark, rows, SCHEMA)), expected
    )


def test_handles_empty_input(spark):
    assert group_near_duplicate_vectors(make_df(spark, [], SCHEMA)).isEmpty()
