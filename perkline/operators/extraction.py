"""Extraction of one sign-up cohort from the source database, so that users have comparable tenure."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import identifier, wall_clock
from perkline.operators.joins import semi_join, lookup_join, repeat_rows
from perkline.runtime import materialize
from perkline.schemas import REQUIRED_TABLES, TravelTables


@dataclass(frozen=True)
class SignUpWindow:
    """Inclusive sign-up timestamp range. The default excludes sign-ups after 00:00 on 31 December."""

    first: datetime = datetime(2022, 1, 1)
    last: datetime = datetime(2022, 12, 31)


SIGN_UPS_2022 = SignUpWindow()


def extract_users(users: DataFrame, window: SignUpWindow = SIGN_UPS_2022) -> DataFrame:
    """Return users who signed up within the window."""
    start = wall_clock(window.first)
    end = wall_clock(window.last)
    return users.filter(f"sign_up_date >= {start} AND sign_up_date <= {end}")


def extract_sessions(
    sessions: DataFrame, users: DataFrame, window: SignUpWindow = SIGN_UPS_2022
) -> DataFrame:
    """Return all sessions of users who signed up within the window, regardless of session date."""
    return semi_join(sessions, extract_users(users, window), "user_id")


def extract_trip_session_counts(
    sessions: DataFrame, users: DataFrame, window: SignUpWindow = SIGN_UPS_2022
) -> DataFrame:
    """Count the sign-up cohort's sessions per ``trip_id`` as ``_mentions``."""
    trip_sessions = sessions.select("user_id", "trip_id").filter("trip_id IS NOT NULL")
    sessions_by_trip = extract_sessions(trip_sessions, users, window).groupBy("trip_id")
    return materialize(sessions_by_trip.agg(F.expr("count(*) AS _mentions")))


def extract_bookings(bookings: DataFrame, trip_session_counts: DataFrame) -> DataFrame:
    """Return each flight or stay once per session that references its trip."""
    bookings_with_counts = lookup_join(bookings, trip_session_counts, "trip_id")
    return repeat_rows(bookings_with_counts, "_mentions").select(
        *map(identifier, bookings.columns)
    )


def extract_tables(
    source: TravelTables, window: SignUpWindow = SIGN_UPS_2022
) -> TravelTables:
    """Extract the sign-up cohort from all of a site's available source tables."""
    users, sessions = source.users, source.sessions
    bookings = {
        name: table
        for name, table in source.present().items()
        if name not in REQUIRED_TABLES
    }
    if bookings:
        trip_session_counts = extract_trip_session_counts(sessions, users, window)
        bookings = {
            name: extract_bookings(table, trip_session_counts)
            for name, table in bookings.items()
        }
    return TravelTables(
        extract_users(users, window),
        extract_sessions(sessions, users, window),
        **bookings,
    )
