"""Export data for users who signed up in 2022 to bronze. Each query returns the rows read back from the CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkline.operators import extraction
from perkline.runtime import new_temp_path
from perkline.sources.bronze import BronzeLayer
from perkline.sources.tables import read_table


def extract_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export users to bronze, limited to 2022 sign-ups so that their tenure is comparable."""
    return _round_trip_export(
        "users", extraction.extract_users(read_table(spark, sf_dir, "users"))
    )


def extract_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all sessions of the 2022 sign-ups to bronze, regardless of session date."""
    sessions = read_table(spark, sf_dir, "sessions")
    users = read_table(spark, sf_dir, "users")
    return _round_trip_export("sessions", extraction.extract_sessions(sessions, users))


def extract_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the flights of the 2022 sign-ups to bronze.

    Flights have no user ID and are joined through sessions, so each flight appears once per session that
    references its trip.
    """
    return _export_bookings(spark, sf_dir, "flights")


def extract_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the hotel stays of the 2022 sign-ups to bronze.

    Each stay appears once per session that references its trip. No cleaning is applied, since bronze
    holds raw data.
    """
    return _export_bookings(spark, sf_dir, "hotels")


def _export_bookings(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    sessions = read_table(spark, sf_dir, "sessions")
    users = read_table(spark, sf_dir, "users")
    trip_session_counts = extraction.extract_trip_session_counts(sessions, users)
    return _round_trip_export(
        table,
        extraction.extract_bookings(
            read_table(spark, sf_dir, table), trip_session_counts
        ),
    )


def _round_trip_export(table: str, df: DataFrame) -> DataFrame:
    bronze = BronzeLayer(df.sparkSession, new_temp_path(df.sparkSession, "bronze"))
    return bronze.read_own_export(table, bronze.add({table: df})[table])
