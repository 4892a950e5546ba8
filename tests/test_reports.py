"""Tests for segment reports with constant metrics, ties, small clusters and noise points."""

import pytest

from perkline.clustering.projection import MODEL_INPUTS
from perkline.operators import comparisons, perks, profiles
from perkline.operators.bootstrap import bootstrap_mean_intervals
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def segments(spark, n_users, cluster_id, **metrics):
    """Build segmented users from SQL expressions over ``id``. Metrics default to 0.1 to expose floating-point error."""
    columns = {name: "0.1" for name in (*MODEL_INPUTS, "flight_discount")} | metrics
    return spark.range(n_users, numPartitions=3).selectExpr(
        "id AS user_id",
        f"int({cluster_id}) AS cluster_id",
        *(f"double({value}) AS {name}" for name, value in columns.items()),
    )


def test_equal_cluster_means_scale_to_midpoint(spark):
    users = segments(
        spark, 100, "least(id div 7, 2)", nights="10 * pow(2, least(id div 7, 2))"
    )
    scaled = profiles.scale_across_clusters(profiles.cluster_means(users))
    scaled_nights = scaled.filter("metric = 'nights'").select(
        "cluster_id", "scaled_value"
    )
    assert_same_rows(scaled_nights, [(0, 0.0), (1, 1 / 3), (2, 1.0)])
    assert collect_sorted_rows(
        scaled.filter("metric != 'nights'").select("scaled_value").distinct()
    ) == [(0.5,)]


def test_anova_handles_zero_variance(spark):
    users = segments(
        spark, 100, "least(id div 7, 2)", nights="0.1 * least(id div 7, 2)"
    )
    result = perks.compute_anova(users, ["avg_clicks", "nights"])
    assert collect_sorted_rows(result) == [
        ("avg_clicks", None, None, 0, 0.1),
        ("nights", None, 1.0, 2, 0.2),
    ]


def test_perk_and_persona_ties_resolve_to_first_and_noise_is_unassigned(spark):
    users = segments(spark, 100, "least(id div 7, 2) - 1")
    recommendations = (
        perks.recommend_perks(users)
        .select("cluster_id", "perk", "perk_score")
        .distinct()
    )
    first_perk = ("Exclusive Discounts", 0.0)
    assert_same_rows(
        recommendations, [(-1, None, None), (0, *first_perk), (1, *first_perk)]
    )
    personas = perks.assign_personas(users).select("cluster_id", "persona")
    assert_same_rows(
        personas, [(-1, None), (0, "Efficiency Travelers"), (1, "Efficiency Travelers")]
    )


def test_bootstrap_intervals_for_large_singleton_and_constant_segments(spark):
    users = segments(spark, 30_001, "id div 30000", nights="id % 10")
    rows = {
        (r.cluster_id, r.metric): r
        for r in bootstrap_mean_intervals(users, ["nights", "avg_clicks"]).collect()
    }
    std_error = (8.25 / 30_000) ** 0.5
    expected = pytest.approx(
        (4.5 - 1.96 * std_error, 4.5 + 1.96 * std_error), abs=std_error / 2
    )
    assert rows[0, "nights"][-2:] == expected
    assert rows[1, "nights"][-3:] == (0, 0, 0)
    assert rows[0, "avg_clicks"][-3:] == (0.1, 0.1, 0.1)


def test_bootstrap_intervals_are_independent_of_partitioning(spark):
    users = segments(spark, 500, "id % 2", nights="id % 7")
    assert_same_rows(
        bootstrap_mean_intervals(users.repartition(5), ["nights"]),
        bootstrap_mean_intervals(users, ["nights"]),
    )


def test_exemplars_are_limited_before_shuffle_and_ties_break_by_user_id(spark):
    exemplars = profiles.find_exemplars(
        segments(spark, 50, "id div 48", pca_x="1", pca_y="1"), per_cluster=3
    )
    assert "row_number(), 3, Partial" in get_physical_plan(exemplars)
    expected = [(0, 1, 0), (0, 2, 1), (0, 3, 2), (1, 1, 48), (1, 2, 49)]
    assert_same_rows(
        exemplars.select("cluster_id", "exemplar_rank", "user_id"), expected
    )


@pytest.mark.parametrize(
    ("n_users", "first", "second", "index"),
    [
        (12, "id % 3", "7 - id % 3", 1.0),
        (12, "0", "0", 1.0),
        (12, "id", "id", 1.0),
        (1, "0", "0", 1.0),
        (12, "id % 3", "0", 0.0),
        (4, "id % 2", "id div 2", -0.5),
    ],
)
def test_adjusted_rand_index(spark, n_users, first, second, index):
    labels = spark.range(n_users).selectExpr(f"{first} AS a", f"{second} AS b")
    table = comparisons.with_adjusted_rand_index(
        comparisons.build_contingency_table(labels, "a", "b", "share"), "a", "b"
    )
    assert_same_rows(table.select("adjusted_rand").distinct(), [(index,)])
