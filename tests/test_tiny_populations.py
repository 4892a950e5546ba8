"""Jobs return sensible results for zero-variance input: a single user or identical users."""

import pytest

from perkline.queries import pipelines, reports, segments
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module", params=[1, 6])
def n_users(request):
    return request.param


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory, n_users):
    """Return a function that runs a query on identical users and collects the distinct rows of the given columns."""
    base_session = dict(
        trip_id="t", session_start="2023-02-01", page_clicks=7, flight_booked=True
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("alike"),
        users=[
            dict(user_id=user_id, sign_up_date="2022-06-01")
            for user_id in range(n_users)
        ],
        sessions=[base_session | {"user_id": user_id} for user_id in range(n_users)],
        flights=[dict(trip_id="t", base_fare_usd=0.1)],
    )
    return lambda query, *columns: collect_sorted_rows(
        query(spark, data_dir).select(*columns).distinct()
    )


def test_pca_explained_variance_is_null(ask):
    assert ask(
        segments.pca_explained_variance, "variance_ratio", "cumulative_ratio"
    ) == [(None, None)]


def test_kmeans_assigns_all_users_to_first_segment(ask):
    assert ask(pipelines.source_to_gold, "cluster_id", "pca_x", "pca_y") == [(0, 0, 0)]
    assert ask(segments.choose_k, "total_cost", "overall_silhouette", "is_chosen") == [
        (0, None, False)
    ]
    assert ask(segments.segment_stability, "cluster_id", "agreement") == [(0, 1)]


def test_dbscan_requires_five_users_to_form_a_cluster(ask, n_users):
    forms_cluster = n_users >= 5
    quality = ask(
        segments.dbscan_quality,
        "cluster_id",
        "n_core",
        "n_clusters",
        "overall_silhouette",
    )
    assert quality == [(0, n_users, 1, None) if forms_cluster else (-1, 0, 0, None)]
    assert ask(segments.dbscan_core_distances, "core_distance") == [
        (0 if forms_cluster else None,)
    ]


def test_reports_return_null_statistics_and_zero_width_intervals(ask, n_users):
    assert ask(segments.approx_silhouette, "n_users", "overall_silhouette") == [
        (n_users, None)
    ]
    assert ask(reports.perk_intervals, "ci_low", "ci_high") == [
        (0, 0),
        (0.1, 0.1),
        (7, 7),
    ]
    assert ask(reports.perk_hypothesis_tests, "f_statistic", "eta_squared") == [
        (None, None)
    ]


def test_fare_varying_only_by_rounding_error_is_treated_as_constant(spark, tmp_path):
    base_session = dict(session_start="2023-02-01", flight_booked=True)
    user_trips = [
        (user_id, f"{user_id}-{trip}")
        for user_id in range(60)
        for trip in range(1 + user_id % 6)
    ]
    data_dir = write_tables(
        tmp_path,
        users=[dict(user_id=user_id) for user_id in range(60)],
        sessions=[
            base_session | dict(user_id=user_id, trip_id=trip, page_clicks=user_id)
            for user_id, trip in user_trips
        ],
        flights=[dict(trip_id=trip, base_fare_usd=99.9) for _, trip in user_trips],
    )
    assert collect_sorted_rows(
        segments.standardize(spark, data_dir).select("avg_flight_fare").distinct()
    ) == [(0,)]
    correlations = segments.feature_correlations(spark, data_dir).filter(
        "feature_b = 'avg_flight_fare'"
    )
    assert collect_sorted_rows(correlations.select("pearson").distinct()) == [(None,)]
    hypothesis_tests = reports.perk_hypothesis_tests(spark, data_dir).filter(
        "metric = 'avg_flight_fare'"
    )
    assert collect_sorted_rows(hypothesis_tests.select("f_statistic")) == [(None,)]
