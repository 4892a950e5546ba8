"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pytest

from perkline.operators.engagement import estimate_active_users
from perkline.queries import cohort, cohort_sql, features
from tests.brute_force import CAPPED_COLUMNS, build_uncapped_features
from tests.support import (
    assert_matches_frame,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
)


def quantile_error_bounds(values, probability):
    """Return a ``pytest.approx`` that matches values within 0.1% rank error of the quantile."""
    sorted_values, n = np.sort(values), len(values)
    ranks = (
        math.floor((probability - 0.001) * n),
        math.ceil((probability + 0.001) * n) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    return pytest.approx((low + high) / 2, abs=(high - low) / 2 + 1e-9 * abs(high))


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_of_raw_measures_are_within_error_bounds(spark, folder):
    sources = {"page_clicks": "sessions", "base_fare_usd": "flights"}
    result = features.approx_quantile_bounds(spark, folder).collect()
    assert [row.measure for row in result] == [*sources, "hotel_per_room_usd", "nights"]
    for measure, n_values, *estimates in result:
        source = sources.get(measure, f"({cohort_sql.REPAIRED_STAYS})")
        values = run_sql(
            folder, f"SELECT {measure} FROM {source} WHERE NOT isnan({measure})"
        )[0]
        assert n_values == len(values)
        assert estimates == [
            quantile_error_bounds(values.to_numpy(), p) for p in (0.01, 0.5, 0.99)
        ]


def test_features_are_capped_at_approx_quantiles(spark, folder):
    result = features.approx_user_features(spark, folder)
    expected = build_uncapped_features(folder)
    caps = result.toPandas()[CAPPED_COLUMNS].agg(["min", "max"])
    for name in CAPPED_COLUMNS:
        assert list(caps[name]) == [
            quantile_error_bounds(expected[name], p) for p in (0.01, 0.99)
        ]
        expected[name] = expected[name].clip(*caps[name])
    assert_matches_frame(result, expected)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_small_distinct_counts_are_exact(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = f"""
    SELECT coalesce(month, 'all') AS time_span, count(*) AS n_rows,
           count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (flight_booked OR hotel_booked) AS n_bookers,
           count(DISTINCT trip_id) AS n_trips
    FROM (SELECT *, strftime(session_start, '%Y-%m') AS month FROM ({cohort_sql.CAMPAIGN_SESSIONS}))
    GROUP BY ROLLUP (month)
    """
    assert_matches_sql(cohort.approx_active_users(spark, folder), folder, sql)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    sessions = spark.range(300_000).selectExpr(
        "id % 200000 AS user_id",
        "string(id) AS trip_id",
        "id < 50000 AS flight_booked",
        "false AS hotel_booked",
        "make_timestamp_ntz(2023, 2 + id % 3, 1, 0, 0, 0) AS session_start",
    )
    estimates = collect_sorted_rows(estimate_active_users(sessions).drop("n_rows"))
    assert estimates[-1][1:] == pytest.approx((200_000, 50_000, 300_000), rel=0.05)
    for variant_df in (sessions.union(sessions).repartition(5), sessions.coalesce(1)):
        assert (
            collect_sorted_rows(estimate_active_users(variant_df).drop("n_rows"))
            == estimates
        )
