"""Selection of the engaged cohort: users who returned or booked during the campaign."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import wall_clock
from perkline.operators.joins import semi_join, many_to_many_join
from perkline.runtime import materialize

CAMPAIGN_START = datetime(2023, 1, 4)

# SQL predicate for sessions with a booking. Flags may be booleans or 0/1.
BOOKED = "(boolean(flight_booked) OR boolean(hotel_booked))"

# Session columns added to a booking during attribution.
VISIT_COLUMNS = ("user_id", "session_id", "trip_id", "session_start", "cancellation")


@dataclass(frozen=True)
class CohortRule:
    """Cohort membership criteria: at least ``min_sessions`` sessions or a booking in ``[start, end)``."""

    start: datetime = CAMPAIGN_START
    end: datetime | None = None
    min_sessions: int = 2

    def in_period(self) -> str:
        """Return a SQL predicate matching sessions that started in the period."""
        start_predicate = f"session_start >= {wall_clock(self.start)}"
        return (
            f"{start_predicate} AND session_start < {wall_clock(self.end)}"
            if self.end
            else start_predicate
        )

    def engaged(self, n_sessions: str, n_bookings: str) -> str:
        """Return a SQL predicate matching engaged users by their session and booking counts in the period."""
        return f"({n_sessions} >= {self.min_sessions} OR {n_bookings} > 0)"


CAMPAIGN_RULE = CohortRule()


def filter_sessions_in_period(
    sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Return sessions that started during the period."""
    return sessions.filter(rule.in_period())


def filter_user_sessions(
    sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Return sessions in the period that have a non-null ``user_id``."""
    return filter_sessions_in_period(sessions, rule).filter("user_id IS NOT NULL")


def aggregate_user_activity(
    sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Count each user's sessions and bookings in the period and add an ``engaged`` flag."""
    counts = (
        filter_user_sessions(sessions, rule)
        .groupBy("user_id")
        .agg(
            F.expr("count(session_id) AS n_sessions"),
            F.expr("count_if(boolean(flight_booked)) AS n_flight_bookings"),
            F.expr("count_if(boolean(hotel_booked)) AS n_hotel_bookings"),
        )
    )
    is_engaged = rule.engaged("n_sessions", "n_flight_bookings + n_hotel_bookings")
    return counts.selectExpr("*", f"{is_engaged} AS engaged")


def get_engaged_user_ids(
    sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Return the ``user_id`` of every cohort member, including those without an account."""
    return aggregate_user_activity(sessions, rule).filter("engaged").select("user_id")


def cohort_users(
    users: DataFrame, sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Filter ``users`` to members of the cohort."""
    return semi_join(users, get_engaged_user_ids(sessions, rule), "user_id")


def cohort_sessions(sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE) -> DataFrame:
    """Return the cohort's sessions in the period."""
    return semi_join(
        filter_user_sessions(sessions, rule),
        get_engaged_user_ids(sessions, rule),
        "user_id",
    )


def get_trip_visits(sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE) -> DataFrame:
    """Select ``VISIT_COLUMNS`` from sessions in the period that have both a ``user_id`` and a ``trip_id``."""
    return (
        filter_user_sessions(sessions, rule)
        .filter("trip_id IS NOT NULL")
        .select(*VISIT_COLUMNS)
    )


def filter_cohort_bookings(
    bookings: DataFrame, sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Filter flights or stays to trips referenced by the cohort's sessions, without join fan-out."""
    user_trips = get_trip_visits(sessions, rule).select("user_id", "trip_id")
    cohort_trips = semi_join(
        user_trips, get_engaged_user_ids(sessions, rule), "user_id"
    )
    return semi_join(bookings, cohort_trips, "trip_id")


def attribute_bookings(
    bookings: DataFrame, sessions: DataFrame, rule: CohortRule = CAMPAIGN_RULE
) -> DataFrame:
    """Join cohort sessions to flights or stays on ``trip_id``, returning one row per matching pair."""
    visits = semi_join(
        get_trip_visits(sessions, rule), get_engaged_user_ids(sessions, rule), "user_id"
    )
    return many_to_many_join(materialize(visits), bookings, "trip_id")
