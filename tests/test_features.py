"""Tests for cohort selection and user features on a dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime

import pytest

from perkline.operators import cohort, extraction
from perkline.operators.cleaning import clean_stays
from perkline.operators.features import build_features, build_uncapped_features
from perkline.plans.segmentation import fit_segments
from perkline.schemas import TravelTables
from perkline.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    collect_sorted_rows,
    table,
)

USER_COLUMNS = (
    "user_id",
    "sign_up_date",
    "has_children",
    "married",
    "home_airport_lat",
)
USERS = [
    (1, "2022-01-01", True, True, 40.0),
    (2, "2022-06-15", False, True, 34.0),
    (3, "2022-12-31", False, False, 41.0),
    (4, "2022-03-01", True, False, 47.0),
    (5, "2022-09-09", None, False, float("nan")),
    (6, "2022-12-31 08:00", False, False, 33.0),
    (7, "2021-12-31", False, False, 29.0),
]
SESSION_COLUMNS = (
    *("session_id", "user_id", "trip_id", "session_start", "page_clicks"),
    *("flight_discount", "flight_booked", "hotel_booked", "cancellation"),
)
SESSIONS = [
    ("s1", 1, "t1", "2023-01-04 00:00:00", 10, True, True, True, False),
    ("s2", 1, "t1", "2023-01-05 09:00:00", 20, False, True, True, True),
    ("s3", 1, "t2", "2023-02-01 09:00:00", 30, False, True, True, False),
    ("s4", 2, "t3", "2023-01-03 23:59:59", 5, False, True, True, False),
    ("s5", 2, None, "2023-01-10 09:00:00", 7, False, False, False, False),
    ("s6", 3, "t4", "2023-03-01 09:00:00", 8, False, False, True, False),
    ("s7", 4, "t5", "2023-03-02 09:00:00", 12, True, True, False, False),
    ("s8", 5, None, "2023-04-01 09:00:00", 2, False, False, False, False),
    ("s9", 5, None, "2023-04-02 09:00:00", None, False, False, False, False),
    ("s10", 99, "t6", "2023-04-03 09:00:00", 9, False, True, False, False),
]
FLIGHT_COLUMNS = ("trip_id", "base_fare_usd", "checked_bags", "seats")
FLIGHTS = [
    ("t1", 300.0, 2, 2),
    ("t2", 600.0, 0, 1),
    ("t3", 150.0, 1, 1),
    ("t5", 1000.0, 1, 1),
    ("t6", 50.0, 0, 1),
    (None, 9999.0, 9, 9),
]
STAY_COLUMNS = (
    "trip_id",
    "check_in_time",
    "check_out_time",
    "nights",
    "hotel_per_room_usd",
)
STAYS = [
    ("t1", "2023-02-01 15:00", "2023-02-04 11:00", -1, 100.0),
    ("t2", "2023-03-01 09:00", "2023-03-01 18:00", 1, 80.0),
    ("t3", "2023-02-10 15:00", "2023-02-12 11:00", 2, 90.0),
    ("t4", "2023-04-01 23:59", "2023-04-02 00:01", 0, 250.0),
    ("t7", "2023-05-03 15:00", "2023-05-01 11:00", 2, 70.0),
    ("t8", "2023-05-03 15:00", None, 2, 70.0),
]


@pytest.fixture(scope="module")
def site(spark):
    def build_table(name, columns, rows):
        return table(
            spark, name, [dict(zip(columns, row, strict=True)) for row in rows]
        )

    return TravelTables(
        build_table("users", USER_COLUMNS, USERS),
        build_table("sessions", SESSION_COLUMNS, SESSIONS),
        build_table("flights", FLIGHT_COLUMNS, FLIGHTS),
        build_table("hotels", STAY_COLUMNS, STAYS),
    )


def values(df, column):
    return sorted(value for (value,) in df.select(column).collect())


def test_extraction_uses_inclusive_bounds_and_emits_one_booking_per_session(site):
    extracts = extraction.extract_tables(site)
    assert values(extracts.users, "user_id") == [1, 2, 3, 4, 5]
    assert values(extracts.flights, "trip_id") == ["t1", "t1", "t2", "t3", "t5"]


def test_cohort_contains_users_who_returned_or_booked_in_period(site):
    assert values(cohort.get_engaged_user_ids(site.sessions), "user_id") == [
        1,
        3,
        4,
        5,
        99,
    ]
    assert values(cohort.cohort_users(site.users, site.sessions), "user_id") == [
        1,
        3,
        4,
        5,
    ]
    cohort_flights = cohort.filter_cohort_bookings(site.flights, site.sessions)
    assert values(cohort_flights, "trip_id") == ["t1", "t2", "t5", "t6"]


def test_cohort_rule_is_configurable(site):
    rule = cohort.CohortRule(
        datetime(2023, 3, 1), end=datetime(2023, 4, 3, 9), min_sessions=3
    )
    assert values(cohort.get_engaged_user_ids(site.sessions, rule), "user_id") == [3, 4]


def test_cleaning_is_idempotent(site):
    sessions = cohort.cohort_sessions(site.sessions)
    stays = clean_stays(site.hotels)
    assert collect_sorted_rows(stays.select("trip_id", "nights")) == [
        ("t1", 3),
        ("t3", 2),
        ("t4", 1),
    ]
    assert_same_rows(cohort.cohort_sessions(sessions), sessions)
    assert_same_rows(clean_stays(stays), stays)


def test_features_count_bookings_per_session_and_fill_missing_values_before_capping(
    site,
):
    features = build_features(site)
    expected = [
        (
            1,
            True,
            True,
            40.0,
            0.0,
            3,
            19.76,
            1,
            1 / 3,
            3,
            3,
            4 / 3,
            400.0,
            5 / 3,
            2.94,
            100.0,
            1 / 3,
        ),
        (
            3,
            False,
            False,
            41.0,
            0.0,
            1,
            8.0,
            0,
            0.0,
            0,
            1,
            0.0,
            0.0,
            0.0,
            1.0,
            245.5,
            0.0,
        ),
        (
            4,
            True,
            False,
            47.0,
            0.0,
            1,
            12.0,
            0,
            1.0,
            1,
            0,
            1.0,
            982.0,
            1.0,
            0.0,
            0.0,
            0.0,
        ),
        (
            5,
            False,
            False,
            0.0,
            0.0,
            2,
            2.18,
            0,
            0.0,
            0,
            0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
        ),
    ]
    assert_same_rows(features.rows, expected)
    assert features.n_users == 4
    assert features.bounds["avg_flight_fare"] == pytest.approx((0, 982))


def test_features_accept_numeric_flags_and_missing_booking_tables(spark, site):
    sessions = spark.createDataFrame(
        [("a", 4, 6, 0, 1, 1), ("b", 4, 9, 1, 0, 0), ("c", 4, 15, 1, 1, 0)],
        [
            "session_id",
            "user_id",
            "page_clicks",
            "flight_discount",
            "flight_booked",
            "cancellation",
        ],
    ).selectExpr(
        "*", "0 AS hotel_booked", "TIMESTAMP_NTZ '2023-02-01' AS session_start"
    )
    features = build_features(TravelTables(site.users, sessions)).rows
    assert_same_rows(
        features, [(4, True, False, 47.0, 0.0, 3, 10.0, 1, 2 / 3, 2, 0, 1 / 3)]
    )
    with pytest.raises(
        ValueError, match="avg_flight_fare, avg_hotel_price, nights, checked_bags"
    ):
        fit_segments(features)


def test_feature_plan_uses_native_operators_predicate_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = capture_executed_plans(
        spark, lambda: build_uncapped_features(read_tables(spark, small_dir)).collect()
    )
    assert "GreaterThanOrEqual(session_start" in plan
    for forbidden_term in (
        "Python",
        "Pandas",
        "Cartesian",
        "NestedLoop",
        "hotel_name",
        "session_end",
    ):
        assert forbidden_term not in plan


def test_build_features_scans_sessions_once(spark, small_dir, no_broadcasts):
    tables = read_tables(spark, small_dir)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    build_features(
        replace(
            tables,
            sessions=tables.sessions.mapInArrow(count_rows, tables.sessions.schema),
        )
    )
    assert n_rows_read.value == tables.sessions.count()
