"""Tests for the clustering operators on synthetic points, with regions small enough to exercise every code path."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from perkline.clustering import kmeans
from perkline.clustering.components import connected_components, add_sorted_index
from perkline.clustering.dbscan import dbscan
from perkline.clustering.geometry import (
    box_gaps,
    get_box_bounds,
    distances,
    build_kd_tree,
)
from perkline.clustering.neighbours import kth_distances
from perkline.clustering.points import (
    distinct_points,
    batch_to_matrix,
    sum_over_batches,
)
from perkline.clustering.probes import estimate_silhouettes
from perkline.clustering.projection import Projection
from perkline.clustering.regions import Regions, route_to_regions
from perkline.clustering.silhouette import (
    EXACT_NODES,
    approx_silhouette,
    score_local_points,
    silhouette,
)
from perkline.plans.segmentation import SegmentationSettings, fit_segments
from perkline.plans.tuning import compare_cluster_counts, segment_from_sample
from perkline.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def make_points_df(spark, points, **columns):
    """Return a DataFrame and its feature columns. User IDs ascend; some are negative and most exceed 32 bits."""
    points = np.asarray(points, dtype=float).reshape(len(points), -1)
    features = [f"c{axis}" for axis in range(points.shape[1])]
    ids = (np.arange(len(points)) - 3) * (2**45 + 1)
    arrays = {"user_id": ids, **dict(zip(features, points.T, strict=True)), **columns}
    return spark.createDataFrame(pa.table(arrays)).repartition(4, "user_id"), features


def collect_in_id_order(df, column):
    return df.toArrow().sort_by("user_id")[column].to_pylist()


def generate_skewed_points(n_points, dimensions, seed=0):
    """Generate blobs, a lattice, sparse noise and distant outliers, with a third of all rows at a single point."""
    rng = np.random.default_rng(seed)
    group_size = n_points // 6
    groups = [
        rng.normal(0, 0.5, (group_size, dimensions)),
        rng.normal(3, 0.05, (group_size, dimensions)),
        rng.integers(-12, -8, (group_size, dimensions)) * 0.5,
        rng.uniform(-6, 6, (group_size, dimensions)),
        rng.normal(0, 300, (3, dimensions)),
        np.full((2 * group_size, dimensions), 0.75),
    ]
    return rng.permutation(np.vstack(groups))


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df, features = make_points_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)])
    projection = Projection.fit(df, features, n_components=None)
    scaled = projection.project(df).select(*projection.coordinates)
    assert_same_rows(scaled, [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)])
    assert collect_sorted_rows(projection.correlation_table(spark)) == [
        ("c0", "c1", 3, None)
    ]


def test_scaling_is_numerically_stable_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=5000)
    df, features = make_points_df(spark, values)
    assert Projection.fit(df, features, 1).deviations == pytest.approx(
        [values.std()], rel=1e-12
    )


def test_pca_orders_components_by_variance_and_breaks_sign_ties_by_first_feature(spark):
    df, features = make_points_df(spark, [(2, 2), (-2, -2), (1, -1), (-1, 1)])
    projection = Projection.fit(df, features, n_components=1)
    loading = 0.5**0.5
    expected = [(1, 0.8, 0.8, loading, loading), (2, 0.2, 1.0, loading, -loading)]
    assert_same_rows(projection.component_table(spark), expected)
    assert projection.explained_variance == pytest.approx(0.8)
    assert projection.project(df).columns == [*df.columns, "pca_x"]


def test_rejects_invalid_inputs_and_settings(spark):
    df, features = make_points_df(spark, [(1, 2), (2, np.inf), (3, 1)])
    with pytest.raises(ValueError, match="infinite values in c1"):
        Projection.fit(df, features)
    with pytest.raises(ValueError, match="n_components"):
        Projection.fit(df, features, n_components=3)
    with pytest.raises(ValueError, match="unknown method"):
        SegmentationSettings(method="spectral")
    with pytest.raises(ValueError, match="starting centre"):
        kmeans.refit_centres(df, features, [(0.0,)])


def test_segmentation_clusters_on_three_components_but_outputs_two(spark):
    df, features = make_points_df(spark, generate_skewed_points(300, 4))
    fit = fit_segments(
        df, SegmentationSettings(inputs=features, n_components=3, n_clusters=2)
    )
    assert fit.segments.columns == [*df.columns, "cluster_id", "pca_x", "pca_y"]
    assert np.shape(fit.centres) == (2, 3)


def test_kmeans_recovers_known_clusters(spark):
    df, features = make_points_df(spark, [0, 1, 10, 11, 20, 21])
    fit = kmeans.fit_best_start(df, features, [3])[3]
    assert (fit.means.ravel().tolist(), fit.cost) == ([0.5, 10.5, 20.5], 1.5)


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    df, features = make_points_df(spark, [4, 4, 4, 9])
    fit = kmeans.fit_best_start(df, features, [3])[3]
    assert (sorted(fit.sizes), fit.cost) == ([0, 1, 3], 0)


def test_kmeans_breaks_ties_by_lowest_index_and_preserves_empty_cluster_centres(spark):
    df, features = make_points_df(spark, [0, 0])
    assert kmeans.refit_centres(df, features, [(-1,), (1,)]).tolist() == [[0], [1]]
    assert collect_in_id_order(
        kmeans.assign_clusters(df, features, [(1,), (-1,)]), "cluster_id"
    ) == [0, 0]


def test_kmeans_accounts_for_rare_outliers_and_is_independent_of_partitioning(spark):
    points = generate_skewed_points(60_000, 2)
    df, features = make_points_df(spark, points)
    fit = kmeans.fit_best_start(df, features, [6])[6]
    brute_force.assert_good_kmeans(
        points, brute_force.assign_clusters(points, fit.means), 6
    )
    repartitioned_fit = kmeans.fit_best_start(df.repartition(13), features, [6])[6]
    assert repartitioned_fit.means == pytest.approx(fit.means, abs=1e-9)


def test_fit_on_ten_percent_sample_generalizes_to_all_users(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40_000, 2)) + 4 * rng.integers(3, size=(40_000, 1))
    result = segment_from_sample(
        make_points_df(spark, points)[0].toDF("user_id", "pca_x", "pca_y")
    )
    assert sum(collect_in_id_order(result, "in_sample")) == pytest.approx(4000, rel=0.1)
    brute_force.assert_good_kmeans(
        points, np.array(collect_in_id_order(result, "cluster_id")), 3
    )


@pytest.mark.parametrize("max_fan_in", [2, 64])
def test_partial_sums_aggregate_with_or_without_shuffle(spark, monkeypatch, max_fan_in):
    monkeypatch.setattr("perkline.clustering.points.MAX_FAN_IN", max_fan_in)
    df = spark.range(1000, numPartitions=5).selectExpr("id", "1L AS one")
    total = sum_over_batches(
        df,
        lambda batch: batch_to_matrix(batch, ["id", "one"]).sum(0),
        (2,),
        n_partitions=5,
    )
    assert total.tolist() == [499_500, 1000]


def test_region_size_is_bounded_on_skewed_data(spark):
    df, features = make_points_df(spark, generate_skewed_points(60_000, 2))
    regions = Regions.cut(distinct_points(df, features, "user_id"), 2, capacity=1000)
    assert (
        max(size for _, size in regions.points.groupBy("region").count().collect())
        < 2500
    )


def test_dbscan_assigns_shared_border_point_to_first_cluster_without_merging(spark):
    left = [0, 0.0625, 0.125, 0.1875, 0.375]
    right = [1.375, 1.5625, 1.625, 1.6875, 1.75]
    df, features = make_points_df(spark, [*left, 0.875, *right, 5])
    assert collect_in_id_order(dbscan(df, features), "cluster_id") == [0] * 6 + [
        1
    ] * 5 + [-1]


@pytest.mark.parametrize(
    ("dimensions", "eps", "min_samples"),
    [(2, 0.5, 5), (2, 0.15, 3), (3, 0.5, 1), (7, 0.9, 5)],
)
def test_dbscan_matches_brute_force(spark, no_broadcasts, dimensions, eps, min_samples):
    points = generate_skewed_points(7200, dimensions)
    df, features = make_points_df(spark, points)
    result = dbscan(df, features, eps, min_samples, region_capacity=150)
    labels, is_core = brute_force.dbscan(points, eps, min_samples)
    assert collect_in_id_order(result, "cluster_id") == labels.tolist()
    assert collect_in_id_order(result, "is_core") == is_core.tolist()


@pytest.mark.parametrize(
    ("points", "labels"), [([1] * 5, [0] * 5), ([1] * 4, [-1] * 4)]
)
def test_dbscan_counts_duplicate_points_towards_min_samples(spark, points, labels):
    assert (
        collect_in_id_order(dbscan(*make_points_df(spark, points)), "cluster_id")
        == labels
    )


@pytest.mark.parametrize("dimensions", [2, 7])
def test_kth_distances_match_brute_force(spark, dimensions):
    points = generate_skewed_points(3000, dimensions)
    result = kth_distances(*make_points_df(spark, points), k=5, region_capacity=100)
    expected = np.sort(brute_force.pairwise_distances(points, points))[:, 4]
    assert collect_in_id_order(result, "core_distance") == expected.tolist()


def test_kth_distances_are_null_with_too_few_rows(spark):
    result = kth_distances(*make_points_df(spark, [-1, 2, 2, 3]), k=5)
    assert collect_in_id_order(result, "core_distance") == [None] * 4


@pytest.mark.parametrize("max_local_edges", [20, 100_000])
def test_connected_components_of_chain_star_and_pairs(spark, max_local_edges):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1999))]
    edges += [(-node, -node - 1) for node in range(2, 40, 2)]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in range(1000, 2000)
    ]
    expected += [(-node, -(node | 1)) for node in range(2, 40)]
    edges_df = create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    assert_same_rows(connected_components(edges_df, max_local_edges), expected)


def test_sorted_index_is_consecutive_across_partitions(spark):
    df = spark.range(400_000).selectExpr("xxhash64(id) AS value")
    indexed_df = add_sorted_index(df, "value", "number")
    assert len(indexed_df.inputFiles()) > 1
    assert indexed_df.toArrow().sort_by("value")["number"].to_pylist() == list(
        range(400_000)
    )


def labelled(spark, points, labels):
    return make_points_df(spark, points, cluster_id=np.array(labels, dtype=np.int32))


@pytest.mark.parametrize(
    ("points", "labels", "overall"),
    [
        ([0, 1, 4, 5], [0, 0, 1, 1], 47 / 63),
        ([0, 1, 4, 5, 20], [0, 0, 1, 1, -1], 47 / 63 * 4 / 5),
        ([0, 1, 20], [0, 0, -1], None),
        ([3, 3, 3, 3], [0, 0, 1, 1], 0.0),
    ],
)
def test_silhouettes_match_hand_computed_values(spark, points, labels, overall):
    df, features = labelled(spark, points, labels)
    assert silhouette(df, features).first().overall_silhouette == pytest.approx(overall)
    assert approx_silhouette(df, features).first().overall_silhouette == pytest.approx(
        overall
    )
    expected = None if overall is None else pytest.approx((overall, 0), abs=1e-4)
    assert estimate_silhouettes(df, features) == {"cluster_id": expected}


def test_silhouette_estimate_handles_skewed_cluster_sizes(spark):
    points = generate_skewed_points(1500, 7)
    ranks = points[:, 0].argsort().argsort()
    labels = np.maximum(ranks // 3 - 200, -1)
    df, features = labelled(spark, points, labels)
    exact = brute_force.silhouette_scores(points, labels).mean()
    assert len(set(labels)) > 300
    assert estimate_silhouettes(df, features)["cluster_id"].value == pytest.approx(
        exact, abs=1e-4
    )
    coarse_estimate = estimate_silhouettes(df, features, allowed_error=0.06)[
        "cluster_id"
    ]
    assert abs(coarse_estimate.value - exact) <= coarse_estimate.error <= 0.06


@pytest.mark.parametrize("dimensions", [1, 2])
def test_silhouettes_match_brute_force(spark, dimensions):
    points = generate_skewed_points(18_000, dimensions)
    labels = np.digitize(points.sum(axis=1), [-1.0, 2.5])
    scores = brute_force.silhouette_scores(points, labels)
    expected = [
        (k, (labels == k).sum(), scores[labels == k].mean(), scores.mean())
        for k in range(3)
    ]
    df, features = labelled(spark, points, labels)
    exact = silhouette(df, features, region_capacity=1000)
    assert_same_rows(exact, expected, tolerance=1e-12)
    assert "Join" not in get_physical_plan(exact)
    assert_same_rows(approx_silhouette(df, features), expected, tolerance=0.002)
    [estimate] = estimate_silhouettes(df, features, ["cluster_id"]).values()
    assert abs(estimate.value - scores.mean()) <= estimate.error <= 0.015


def generate_small_clusters(n_clusters):
    """Generate occasionally overlapping clusters of about 30 points, with density independent of ``n_clusters``."""
    rng = np.random.default_rng(n_clusters)
    labels = rng.integers(n_clusters, size=30 * n_clusters)
    centres = rng.uniform(0, n_clusters**0.5, (n_clusters, 2))
    return centres[labels] + rng.normal(0, 0.15, (len(labels), 2)), labels


def test_silhouette_is_exact_with_many_clusters_and_scattered_noise(spark):
    points, labels = generate_small_clusters(100)
    labels[::20] = -1
    scores = brute_force.silhouette_scores(points, labels)
    expected = [
        (k, (labels == k).sum(), scores[labels == k].mean(), scores.mean())
        for k in range(-1, 100)
    ]
    assert_same_rows(
        silhouette(*labelled(spark, points, labels), region_capacity=100),
        expected,
        tolerance=1e-12,
    )


def test_distance_computations_scale_linearly_with_users_and_clusters(monkeypatch):
    def count_distances(n_clusters):
        sizes, (points, labels) = [], generate_small_clusters(n_clusters)
        for module in ("crowds", "silhouette"):
            monkeypatch.setattr(
                f"perkline.clustering.{module}.distances",
                lambda a, b: sizes.append(len(a) * len(b)) or distances(a, b),
            )
        points_pdf = pd.DataFrame(points, columns=["x", "y"]).assign(
            weight=1.0, cluster_id=labels, resident=True
        )
        score_local_points(points_pdf, ["x", "y"], EXACT_NODES)
        return sum(sizes)

    assert count_distances(1000) < 2.4 * count_distances(500)


def test_approx_silhouette_is_within_tolerance_in_four_dimensions(spark):
    points = generate_skewed_points(6000, 4)
    labels = np.digitize(points.sum(axis=1), [-1.0, 4.0])
    scores = brute_force.silhouette_scores(points, labels)
    result = (
        approx_silhouette(*labelled(spark, points, labels), allowed_error=0.06)
        .orderBy("cluster_id")
        .collect()
    )
    assert [row.n_users for row in result] == np.bincount(labels).tolist()
    for k, row in enumerate(result):
        assert tuple(row)[2:] == pytest.approx(
            (scores[labels == k].mean(), scores.mean()), abs=0.06
        )


def test_silhouette_estimate_computes_distances_in_bounded_batches(spark, monkeypatch):
    def size_limited_distances(points, other_points):
        if len(points) * len(other_points) > 200_000:
            raise MemoryError(f"{len(points)} by {len(other_points)} distances at once")
        return distances(points, other_points)

    points, labels = generate_small_clusters(100)
    label_columns = {"cluster_id": labels, "scattered": np.arange(len(points)) % 150}
    df, features = make_points_df(spark, points, **label_columns)
    monkeypatch.setattr("perkline.clustering.probes.distances", size_limited_distances)
    estimates = estimate_silhouettes(
        df, features, list(label_columns), allowed_error=0.001
    )
    for name, column in label_columns.items():
        assert estimates[name] == pytest.approx(
            (brute_force.silhouette_scores(points, column).mean(), 0), abs=1e-4
        )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_distances_peak_memory_is_independent_of_dimensionality():
    points = np.random.default_rng(0).normal(size=(500, 7))
    actual, peak_bytes = measure_peak_memory(lambda: distances(points, points))
    assert np.allclose(
        actual, np.linalg.norm(points[:, None] - points, axis=2), rtol=1e-14, atol=0
    )
    assert peak_bytes < 2.5 * actual.nbytes


def test_routing_batch_to_many_regions_uses_bounded_memory():
    features = list("abcdefg")
    boxes = (np.zeros((40, 7)), np.ones((40, 7)))
    pdf = pd.DataFrame(
        np.random.default_rng(0).random((10_000, 7)), columns=features
    ).assign(radius=0.5)
    n_routed, peak_bytes = measure_peak_memory(
        lambda: sum(
            len(rows) for rows, _ in route_to_regions(pdf, features, boxes, None)
        )
    )
    assert n_routed == 40 * 10_000
    assert peak_bytes < 20 * 2**20


def test_routing_box_checks_per_point_do_not_grow_with_region_count(monkeypatch):
    def measure_checks_per_point(n_regions):
        """Return bounding box checks per point when all but one point per region already share a label."""
        points = np.random.default_rng(0).normal(size=(n_regions * 2000, 2))
        sizes = []
        leaves = build_kd_tree(points, 2000).leaves()
        boxes = get_box_bounds(leaves)
        min_labels = np.zeros(len(leaves))

        def box_gaps_spy(low, high, lows, highs):
            sizes.append(len(low) if low.ndim > 1 else 0)
            return box_gaps(low, high, lows, highs)

        monkeypatch.setattr("perkline.clustering.regions.box_gaps", box_gaps_spy)
        for region, leaf in enumerate(leaves):
            pdf = pd.DataFrame(points[leaf.members], columns=["x", "y"]).assign(
                region=region, radius=0.5
            )
            list(
                route_to_regions(
                    pdf.assign(label=pdf.index == 0), ["x", "y"], boxes, min_labels
                )
            )
        return sum(sizes) / len(points)

    assert (
        0 < measure_checks_per_point(64) < 0.05
        and measure_checks_per_point(1024) < 0.05
    )


def test_each_kmeans_init_samples_from_all_points_and_keeps_its_local_optimum(spark):
    rng = np.random.default_rng(1)
    centres = np.array([(0, 0), (5, 0), (0, 7), (6, 7)])
    points = centres[rng.integers(4, size=20_000)] + rng.normal(0, 0.3, (20_000, 2))
    df, features = make_points_df(spark, points)
    costs = [fit.cost for fit in kmeans.fit_each_start(df, features, 3)]
    assert max(costs) > 1.05 * min(costs)
    for fit in kmeans.fit_each_start(df, features, 3, max_iterations=1):
        assert brute_force.pairwise_distances(fit.centres, points).min(
            axis=1
        ).tolist() == [0, 0, 0]
        assert fit.means == pytest.approx(
            brute_force.fit_lloyd_kmeans(points, fit.centres, tolerance=np.inf)
        )
    assert kmeans.fit_best_start(df, features, [3])[3].cost == pytest.approx(min(costs))


def test_compares_cluster_counts_from_two_to_thirty(spark):
    df = make_points_df(spark, generate_small_clusters(12)[0])[0].toDF(
        "user_id", "pca_x", "pca_y"
    )
    scores = (
        compare_cluster_counts(df, range(2, 31))
        .select("k", "overall_silhouette")
        .dropna()
        .distinct()
    )
    assert scores.count() == 29
